"""Jobs that transform raw extracts and manually maintained sheets into clean, keyed tables."""
