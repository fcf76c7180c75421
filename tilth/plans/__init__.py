"""Jobs that write data: extract, archive, staging maintenance, transform and the daily run."""
