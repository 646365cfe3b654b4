"""Reports on daily weather summaries."""
