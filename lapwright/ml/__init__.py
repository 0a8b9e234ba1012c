"""Win prediction models, with train/test splits grouped by race to prevent leakage."""
