"""Write DataFrames in JSON Lines format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, TimestampNTZType

from forgepulse.functions.dates import iso_millis
from forgepulse.sources.store import Store


def write_records(
    store: Store, name: str, df: DataFrame, *partition_by: str
) -> DataFrame:
    """Write a DataFrame to ``exports/<name>`` and return the records read back from the export.

    Null fields are included. Dates and timestamps are formatted as ISO 8601 UTC strings with millisecond precision.
    """
    temporal_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DateType | TimestampNTZType)
    ]
    records = df.withColumns(
        {column: iso_millis(column) for column in temporal_columns}
    )
    with store.publishing(f"exports/{name}") as output_dir:
        records.write.partitionBy(*partition_by).json(
            output_dir.path, ignoreNullFields=False
        )
    return store.spark.read.schema(records.schema).json(
        output_dir.path, mode="FAILFAST"
    )
