"""Jobs that process a wiki's JSON edit history."""
