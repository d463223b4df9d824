"""Batch jobs. Each takes a SparkSession and the input location, and returns its main DataFrame.

Jobs that write tables also take ``output_dir``, where they publish them as one complete version.
"""
