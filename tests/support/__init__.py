"""Synthetic data and comparison helpers shared by the tests."""
