"""Column expressions shared by the operators: money, dates, tax rules and JSON payloads."""
