"""Loading feeds into the venue, cinema and indicator tables."""
