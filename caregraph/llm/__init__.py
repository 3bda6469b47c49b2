"""Operators for preparing language-model training text with Spark.

Each module holds one operator on a table of documents (or web pages); ``jobs`` applies them to
the standard tables. Nothing else in the library imports this package.
"""
