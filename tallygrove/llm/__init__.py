"""Operators that prepare a text corpus for training language models. See this package's ``README.md`` for a list.

Nothing else in the library imports this subpackage.
"""
