"""Tax returns, reconciliations and audits. Each report takes DataFrames and returns a DataFrame."""
