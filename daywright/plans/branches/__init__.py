"""Jobs that process manually maintained branch calendars."""
