"""Reusable DataFrame operators that take column names and are independent of the census schema."""
