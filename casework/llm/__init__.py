"""Operators for preparing language-model training data.

Each module holds one operator: a function from DataFrames to DataFrames with
its parameters as arguments. ``queries`` applies them to the document and page
tables. Nothing else in the package imports this subpackage.
"""
