"""Hotspot analysis: top places, grid cells, density-based clusters and near repeats."""
