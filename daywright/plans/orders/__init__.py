"""Jobs that report on orders."""
