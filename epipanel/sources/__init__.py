"""Readers: stored tables, delimited extracts, landed lines and message topics."""
