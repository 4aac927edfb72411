"""Jobs that download the feeds in a manifest and monitor download reliability."""
