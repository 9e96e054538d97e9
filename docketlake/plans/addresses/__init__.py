"""Jobs that parse addresses and join them to geocoding results."""
