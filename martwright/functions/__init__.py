"""Column expressions shared by the operators: money, dates, labels and CSV text."""
