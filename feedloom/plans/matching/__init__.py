"""Entity resolution for duplicate and related venues."""
