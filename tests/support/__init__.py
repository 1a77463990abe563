"""Synthetic test data and single-machine reference implementations to compare the library against."""
