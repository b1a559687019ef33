"""Column expressions and small lookup tables shared by the operators."""
