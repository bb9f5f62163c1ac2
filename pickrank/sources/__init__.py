"""Readers for the input tables, and the store that jobs write to."""
