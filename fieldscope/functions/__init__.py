"""Column expressions: value labels and roles, percentages, number parsing, line splitting."""
