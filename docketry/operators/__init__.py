"""DataFrame operators that build the case tables and keep them up to date."""
