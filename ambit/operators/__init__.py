"""Reusable DataFrame transformations: spatial joins, overlays, neighbour searches and graph operations."""
