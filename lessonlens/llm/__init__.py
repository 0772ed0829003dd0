"""Operators that turn raw pages, documents and conversations into training data.

Nothing else in the library depends on this package.
"""
