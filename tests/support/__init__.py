"""Test data builders and independent reference implementations."""
