"""Daily weather data cleaning and site-level analysis."""
