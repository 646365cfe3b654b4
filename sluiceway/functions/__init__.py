"""Column expressions for text, regular expressions, numbers, timestamps, JSON and payload encodings."""
