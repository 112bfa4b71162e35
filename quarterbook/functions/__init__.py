"""Column expressions for text, monetary amounts, periods, headers and links."""
