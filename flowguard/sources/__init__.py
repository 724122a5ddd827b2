"""Readers and writers: the given flow tables, raw CSV flow logs, Parquet stages and result files."""
