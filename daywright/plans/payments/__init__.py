"""Jobs that report on payments."""
