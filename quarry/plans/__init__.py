"""End-to-end jobs, one module per workload: ads, sessions, taxi, users and flights."""
