"""Jobs that fit and apply statistical models."""
