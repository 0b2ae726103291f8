"""Column expressions and domain vocabulary shared by the operators."""
