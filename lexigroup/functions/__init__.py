"""Column expressions: text cleaning, tokenising, names, dates and ratios."""
