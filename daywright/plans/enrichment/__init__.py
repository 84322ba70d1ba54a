"""Jobs that add date and business-day columns to fact tables."""
