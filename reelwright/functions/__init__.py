"""Column expressions for text, money, dates, fees, passwords and dump fields."""
