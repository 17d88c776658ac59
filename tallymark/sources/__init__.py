"""Readers and writers for Parquet tables, text files, count listings and updatable tables."""
