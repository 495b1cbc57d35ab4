"""Clean, join and model territory-level indicator data with Spark."""

__version__ = "0.1.0"
