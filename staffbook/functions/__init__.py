"""Column expressions: line splitting, strict whole numbers, hire dates, report lines."""
