"""Column functions: text cleaning, JSON event parsing and time formats."""
