"""Column expressions shared by the reports: changes, exact ratios, text."""
