"""Readers of the input tables: track samples, headers, recordings, FIT messages, weather."""
