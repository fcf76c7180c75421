"""Temperature, rainfall, drought and wind analytics by site and district."""
