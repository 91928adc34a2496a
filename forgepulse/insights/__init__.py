"""Anomaly detection on daily repository activity, and outcome prediction for open pull requests."""
