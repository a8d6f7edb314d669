"""Operators that prepare a text corpus for training a language model.

Nothing else in Porchlight imports this package. ``queries`` applies each operator to the tables in a data directory.
"""
