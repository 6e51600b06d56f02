"""A Bronze, Silver and Gold warehouse for payment transactions, built on PySpark."""

__version__ = "0.1.0"
