"""Data quality reports for fetched and staged data, and repairs to the readings."""
