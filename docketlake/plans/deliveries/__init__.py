"""Jobs that export data and deliver it to partners without duplicates."""
