"""Approximate aggregations that shuffle bounded-size sketches instead of incident rows."""
