"""Fitting, validating and applying the price and time-to-sell models."""
