"""Column expressions: hour parsing, CSV line decoding, distances and message text."""
