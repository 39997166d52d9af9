"""Incident time series: monthly trends, weekly patterns, spikes, delays and a dashboard cube."""
