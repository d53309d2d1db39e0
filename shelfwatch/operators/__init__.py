"""Reusable relational building blocks the reports are composed from."""
