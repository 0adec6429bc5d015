"""Reusable distributed operators that work on any DataFrame with the required columns."""
