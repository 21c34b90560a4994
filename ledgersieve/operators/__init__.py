"""DataFrame transformations for validation, reporting and analysis, and their building blocks."""
