"""Column expressions for numbers, times, text, geography and weather."""
