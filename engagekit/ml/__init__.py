"""Feature rows, training, tuning and scoring on MLlib."""
