"""Structured Streaming jobs that process incoming files.

These jobs do not use watermarks: data can arrive days late, and late rows must not be dropped.
State that grows with the crawl is therefore stored in tables rather than in executor memory.
"""
