"""Load, merge, validate and report on daily weather-station observations with Spark."""

__version__ = "0.1.0"
