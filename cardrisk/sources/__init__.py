"""I/O for input tables, CSV exports, persisted tables and working directories."""
