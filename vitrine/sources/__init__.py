"""Readers and writers for the engine's tables, files and streams."""
