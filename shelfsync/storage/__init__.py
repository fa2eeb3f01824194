"""Storage for job output: immutable Parquet directories that are published atomically."""
