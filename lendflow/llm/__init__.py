"""Operators that turn raw web documents into training data for language models.

Each module holds one operator on DataFrames; ``queries`` applies them to a
folder of tables. Nothing outside this subpackage imports it.
"""
