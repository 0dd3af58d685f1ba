"""Plain Parquet tables whose interrupted writes can be retried without losing or duplicating rows.

Each table assumes a single writer. Existing rows are only removed from a caller's directory by
Spark's own overwrite, or by a rename that preserves them. This package never deletes a
caller-supplied path.
"""
