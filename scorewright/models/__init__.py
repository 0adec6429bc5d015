"""Fitting, tuning and applying classifiers."""
