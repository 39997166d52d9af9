"""Spark jobs for police incident reports: curation, reports, maps, models and streams."""

__version__ = "0.1.0"
