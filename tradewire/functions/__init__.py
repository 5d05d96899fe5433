"""Column functions and the small per-record helpers that run inside tasks."""
