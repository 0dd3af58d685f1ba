"""Batch jobs that write tables: the main job, incremental loads and table maintenance."""
