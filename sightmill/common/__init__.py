"""Generic DataFrame utilities: size checks, skew-safe joins, ordering and rejected rows."""
