"""Operators that turn raw web text, pages and conversations into training data."""
