"""Outcome classifiers and the preprocessing that is fitted and saved with them."""
