"""Column expressions for text cleaning, standardization, dates, JSON, ordering and similarity."""
