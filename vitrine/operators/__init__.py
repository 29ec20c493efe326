"""DataFrame operators of the engine, grouped by the data they work on."""
