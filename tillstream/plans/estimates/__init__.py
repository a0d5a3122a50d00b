"""Estimation and machine learning jobs."""
