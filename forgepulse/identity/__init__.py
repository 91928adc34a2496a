"""Resolve email addresses to contributors and their employer affiliations over time."""
