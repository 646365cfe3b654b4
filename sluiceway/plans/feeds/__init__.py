"""Jobs that process small text feeds: contact lists and match results."""
