"""Column expressions for parsing and formatting text, numbers, money and timestamps."""
