"""Data sources: raw crawl data, directory listings and the synthetic corpus."""
