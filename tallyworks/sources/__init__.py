"""Readers and writers for Parquet tables, text folders, stored tables and scratch space."""
