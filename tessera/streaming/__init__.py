"""Structured Streaming jobs over arrival-ordered event and reading feeds."""
