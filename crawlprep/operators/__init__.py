"""Reusable DataFrame transformations from which the jobs and reports are composed."""
