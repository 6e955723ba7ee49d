"""Spark jobs that turn electricity market readings into forecasts of green-energy surplus."""

__version__ = "0.1.0"
