"""I/O for captured datasets, landing directories, Parquet tables and scratch storage."""
