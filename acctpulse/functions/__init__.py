"""Column expressions used by the cleaning and scoring jobs."""
