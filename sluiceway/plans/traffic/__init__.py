"""Traffic sensor jobs: lane flows, route speeds and streaming freeway totals."""
