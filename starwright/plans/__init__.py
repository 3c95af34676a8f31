"""Batch jobs that write data: layered builds, incremental merges and exports."""
