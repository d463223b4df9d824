"""Apartment market analytics on Spark: what to buy, at what price, and how soon it resells."""

__version__ = "0.1.0"
