"""Column expressions shared by the operators: symbols, post times, prices, text formats."""
