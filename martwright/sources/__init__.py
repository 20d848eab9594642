"""Data sources and sinks: source feeds, CSV files and stored tables."""
