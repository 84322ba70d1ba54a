"""Read input tables and publish tables atomically, so readers never see a partial write."""
