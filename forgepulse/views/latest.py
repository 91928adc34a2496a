"""Select the latest records for each repository from history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from forgepulse.operators.joins import lookup
from forgepulse.operators.ranking import first_per_key

# Files in a scan are timestamped individually, all within this many minutes.
SCAN_MINUTES = 5


def get_latest_snapshots(repo_info: DataFrame) -> DataFrame:
    """Return the latest counter snapshot for each repository, breaking ties by highest ID."""
    return first_per_key(
        repo_info, ["repo_id"], [desc("data_collection_date"), desc("repo_info_id")]
    )


def latest_scan(files: DataFrame) -> DataFrame:
    """Return the files from each repository's latest scan, with the scan's end time as ``scan_date``."""
    scan_end_times = files.groupBy("repo_id").agg(
        F.max("data_collection_date").alias("scan_date")
    )
    in_scan_window = (
        f"data_collection_date > scan_date - INTERVAL {SCAN_MINUTES} MINUTES"
    )
    return lookup(files, scan_end_times, "repo_id", "inner").filter(in_scan_window)
