"""MLlib models trained on historical data: yields, forecasts, soil temperature and climate clusters."""
