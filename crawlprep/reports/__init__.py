"""DataFrame reports on crawls, published documents and past runs."""
