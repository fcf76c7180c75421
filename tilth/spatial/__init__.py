"""Spatial analyses that relate sites and fields to neighbouring sites."""
