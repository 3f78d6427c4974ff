"""Reusable DataFrame transformations, parameterized by column name to work on any table."""
