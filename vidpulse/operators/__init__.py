"""DataFrame-to-DataFrame builds and merges of the analytics tables."""
