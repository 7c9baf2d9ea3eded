"""Column functions and their executor-side helpers."""
