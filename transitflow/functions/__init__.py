"""Column expressions shared by the operators: time parsing, geometry, clock text, HTML."""
