"""Data sources and sinks: raw tables, feeds, uploaded files and the warehouse."""
