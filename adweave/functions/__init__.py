"""Column expressions shared by the operators and the queries."""
