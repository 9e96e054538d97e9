"""Jobs that count filings over time and compare them with official totals."""
