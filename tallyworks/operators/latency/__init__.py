"""Operators for analyzing round-trip times from network probes."""
