"""Structured Streaming jobs over the product-view topic."""
