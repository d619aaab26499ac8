"""Readers and writers for input tables, zipped and plain CSV deliveries, and persisted state."""
