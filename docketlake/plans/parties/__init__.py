"""Jobs that label, count and sample case parties."""
