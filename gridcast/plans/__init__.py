"""Market data pipelines as DataFrame transformations, independent of paths and file I/O."""
