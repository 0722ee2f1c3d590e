"""Operators for preparing language-model training data.

Each module holds one operator as plain functions over DataFrames; ``jobs`` runs
them over a folder of tables. Nothing else in the library imports this package.
"""
