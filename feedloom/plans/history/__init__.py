"""Jobs that track changes to the register over time, based on the ``venue_snapshots`` table."""
