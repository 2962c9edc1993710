"""Operators that prepare a corpus for training language models.

Operators that add columns preserve all other input columns, regardless of name; an input column
with the same name as an output column is overwritten. ``jobs`` applies the operators to a directory
of tables. Nothing else in the library depends on this package.
"""
