"""Column expressions shared by the operators: dates, money, labels and geography."""
