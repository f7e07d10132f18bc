"""A daily energy demand index for each country, and models that forecast it."""
