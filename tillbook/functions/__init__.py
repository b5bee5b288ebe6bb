"""Column expressions: the single source of truth for business formulas."""
