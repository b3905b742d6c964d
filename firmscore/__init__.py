"""Profile and score companies from a crawled business registry, on Spark."""

__version__ = "0.1.0"
