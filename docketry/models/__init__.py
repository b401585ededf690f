"""Statistical models of filings and their outcomes."""
