"""Loaders that turn landed API pages and scanner output into tables."""
