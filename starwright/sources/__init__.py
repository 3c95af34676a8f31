"""Data sources and sinks: feeds, the stored warehouse and CSV exports."""
