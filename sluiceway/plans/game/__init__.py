"""Jobs that process raw game score messages: totals, leaderboards and abuse detection."""
