"""Reusable DataFrame transformations for any transaction table."""
