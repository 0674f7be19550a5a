"""Column-level functions: calendar, weather, transforms and image helpers."""
