"""A star-schema warehouse for job postings, built on PySpark."""

__version__ = "0.1.0"
