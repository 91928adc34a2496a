"""The registry of tracked repositories and their collection schedule."""
