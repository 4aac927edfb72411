"""Aggregate reports over the feeds and the venue table."""
