"""Operators that turn a document corpus into training data. Nothing else in the library depends on them."""
