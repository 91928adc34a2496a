"""Defaults shared by several jobs."""

from datetime import datetime

VERSION = "0.2.0"

# Default `as_of` timestamp. Jobs never read the system clock, so reruns are reproducible.
AS_OF = datetime(2025, 1, 1)

# Default calendar `year` for annual reports.
REPORT_YEAR = AS_OF.year - 1

# Lookback window for incremental collection, in days before the point where the previous run stopped.
OVERLAP_DAYS = 2

# IDs and hostnames of the two code-hosting platforms.
HUB = 1
LAB = 2
HUB_HOST = "hub.example"
LAB_HOST = "lab.example"
