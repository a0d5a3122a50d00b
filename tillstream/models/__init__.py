"""Anomaly detection, forecasting and customer segmentation models built from order data."""
