"""Jobs that audit the input tables."""
