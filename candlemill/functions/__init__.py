"""Column expressions for date and time arithmetic, price validation and indicator formulas."""
