"""Data sources and sinks: input tables, CSV directories, persisted tables and scratch storage."""
