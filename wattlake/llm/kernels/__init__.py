"""Small NumPy and Arrow helpers that tasks apply to one bounded batch at a time."""
