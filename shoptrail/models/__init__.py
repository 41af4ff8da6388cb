"""Models that are trained on the action table and used to score it."""
