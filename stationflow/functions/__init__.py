"""Column expressions shared by the operators: measure parsing, dates and page markup."""
