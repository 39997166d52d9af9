"""Batch jobs.

Each module has DataFrame transformations, and entry points that take a SparkSession and a data
directory. Entry points that write tables take ``out_dir``; if it is omitted, they write to a
scratch directory that lasts for the lifetime of the application.
"""
