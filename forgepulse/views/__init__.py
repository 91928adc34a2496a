"""Maintained summary tables and views that the metrics build on."""
