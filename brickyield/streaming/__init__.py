"""Streaming jobs. Each run processes the files that arrived since the previous run, then stops.

A job stores both its checkpoint and its tables in ``output_dir``. Updates can arrive arbitrarily
late, so there are no watermarks; state grows with the number of distinct ids.
"""
