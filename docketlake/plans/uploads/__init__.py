"""Jobs that validate, load and promote analysts' CSV uploads."""
