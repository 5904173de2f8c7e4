"""Brute-force reference implementations of each query, sharing no code with the library.

Each function named after a query takes the input tables as lists of dicts and returns the expected rows as tuples.
"""
