"""Transform the raw energy tables into scores, ranked targets and deployment recommendations."""
