"""Jobs that analyze residential default evictions and their attorney fees."""
