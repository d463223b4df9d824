"""Readers for input tables and writers for intermediate and output tables."""
