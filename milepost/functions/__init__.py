"""Column expressions for time, road geometry, raw lines and labels."""
