"""Column expressions for dates, text, names, ordered lists and addresses."""
