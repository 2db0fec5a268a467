"""Jobs that compose operators and persist the results. Every job is safe to rerun, even after an interruption."""
