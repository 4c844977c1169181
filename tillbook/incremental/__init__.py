"""Incremental table updates that produce the same result as a full rebuild."""
