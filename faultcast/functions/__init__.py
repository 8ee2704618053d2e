"""Column expressions for raw text parsing, time bucketing and alert labels."""
