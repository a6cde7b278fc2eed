"""Column expressions used by the operators: codes, dates, draws, text."""
