"""Column expressions: text, number and time rules shared by the operators."""
