"""Table I/O: Parquet and CSV directories, published releases, and scratch space."""
