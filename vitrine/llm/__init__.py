"""Operators that prepare documents, pages and vectors as language-model training data."""
