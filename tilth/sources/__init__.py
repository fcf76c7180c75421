"""Data sources and sinks: raw responses, staging, input tables and the warehouse."""
