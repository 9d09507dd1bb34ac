"""Column expressions shared by the operators: time parsing, names, values, CSV fields."""
