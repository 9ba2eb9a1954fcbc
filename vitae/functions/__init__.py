"""Column expressions: JSON access, text analysis and the stemmer."""
