"""Operators for preparing language-model training data.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables. Nothing else in the package imports this subpackage.
"""
