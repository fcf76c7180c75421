"""Solar resource analysis: available energy by time and location, and photovoltaic yield."""
