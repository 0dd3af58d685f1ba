"""MLlib models trained on historical runs and fetches."""
