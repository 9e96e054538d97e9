"""Jobs that turn scraped JSON records into the standardized case table."""
