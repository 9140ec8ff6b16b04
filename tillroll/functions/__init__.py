"""Column expressions shared by the operators: money, text keys, calendar and measures."""
