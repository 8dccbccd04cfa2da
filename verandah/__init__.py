"""A property-sales and census warehouse built on PySpark."""

__version__ = "0.1.0"
