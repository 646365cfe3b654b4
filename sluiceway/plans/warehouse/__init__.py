"""Jobs that load and maintain tables, entity stores and wide-column tables."""
