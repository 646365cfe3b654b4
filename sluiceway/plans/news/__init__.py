"""Reports on coded news events and their countries."""
