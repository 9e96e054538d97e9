"""Jobs that report on legal representation and outcomes in evictions."""
