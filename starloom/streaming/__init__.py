"""Streaming loads driven by arriving extract files."""
