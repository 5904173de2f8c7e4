"""Spark jobs for folders of CSV files with mixed schemas, logs from two small games, and training corpora."""

__version__ = "0.1.0"
