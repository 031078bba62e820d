"""Product-catalog jobs on Spark: clean supplier feeds, write descriptions, publish listings."""

__version__ = "0.1.0"
