"""Statistical models of calendar effects on activity."""
