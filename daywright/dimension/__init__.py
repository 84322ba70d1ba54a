"""Holiday rules, schema, and build and publish logic for the date dimension."""
