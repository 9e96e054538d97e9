"""Jobs that process standardized cases and their scrape history."""
