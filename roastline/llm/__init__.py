"""Operators that turn a text corpus into language-model training data.

Each module holds one operator with its own general interface; ``queries`` binds
them to the stored tables.  Nothing else in the library imports this package.
"""
