"""Jobs that load and correct stored payment tables."""
