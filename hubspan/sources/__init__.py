"""Readers and parsers: stored tables, raw purchase feed lines and raw point files."""
