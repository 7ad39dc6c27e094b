"""Operators for functions sampled on uniform grids, either generated here or read from storage."""
