"""Jobs that report on service cases."""
