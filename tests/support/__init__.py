"""Test data and slow, independent reference implementations for computing expected job output."""
