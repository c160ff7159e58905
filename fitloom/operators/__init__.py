"""Jobs that clean, profile, transform, split and evaluate tables."""
