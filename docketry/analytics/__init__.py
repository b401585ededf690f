"""Reports and analyses built on the case tables."""
