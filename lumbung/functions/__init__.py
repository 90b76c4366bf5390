"""Column expressions: names, codes, points, calendar parts and rule labels."""
