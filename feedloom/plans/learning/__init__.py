"""Models that impute missing feed values or cluster towns."""
