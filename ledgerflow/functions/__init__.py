"""Column expressions for money, account attributes, validity intervals and CSV cells."""
