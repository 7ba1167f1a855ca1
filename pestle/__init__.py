"""Pestle turns a pharmaceutical distributor's raw operational tables into a dimensional warehouse on Spark."""

__version__ = "0.1.0"
