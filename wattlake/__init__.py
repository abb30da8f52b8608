"""Load, validate and analyse hourly electricity price series with PySpark."""

__version__ = "0.1.0"
