"""Classifiers that predict whether a click leads to a download."""
