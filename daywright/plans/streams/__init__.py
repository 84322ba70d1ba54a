"""Jobs that read input tables as streams."""
