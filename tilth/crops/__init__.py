"""Crop weather metrics for growing seasons, individual plantings and water use."""
