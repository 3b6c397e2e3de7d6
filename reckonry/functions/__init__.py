"""Column expressions shared by the operators: text parsing, money, rates and dates."""
