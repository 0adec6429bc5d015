"""Column expressions over numbers, text and the ``features`` column."""
