"""Column functions: rates, display formatting, calendar, field parsing, messages."""
