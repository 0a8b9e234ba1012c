"""Pipeline entry points that run several jobs in sequence."""
