"""Jobs that enrich each payment using its account's schedule."""
