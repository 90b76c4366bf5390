"""Query plans: extracts, staging, the star mart, reports, checks and jobs."""
