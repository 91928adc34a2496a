"""Metrics computed by applying a Python function to each daily time series.

Series length is bounded by the date range, regardless of repository activity. Spark aggregates to one value per day
and calls the function in the task that holds the series, so models have no dependency on Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit
from pyspark.sql.types import StructType

from forgepulse.insights.daily_metrics import (
    METRICS,
    HistoryWindow,
    get_nonzero_daily_values,
)
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import register_pickle_by_value
from forgepulse.settings import AS_OF
from forgepulse.sources.store import Source, open_store

register_pickle_by_value(__name__)

FORECAST_DAYS = 14

# Fitted values with a magnitude below this are treated as floating-point error and set to zero.
_EPSILON = 1e-9

# Maximum rows per output batch. Results from multiple series are returned to Spark together.
_RESULT_ROWS = 1000

Model = Callable[[pd.Series], Mapping[str, object] | pd.DataFrame]


@dataclass(frozen=True)
class SeriesQuery:
    """A query that applies ``model`` to the daily series of each repository and measure, skipping all-zero series.

    The model receives a zero-filled series of the 1000 days before ``as_of``, indexed by day and named after the
    measure. It returns a mapping (one row) or a pandas DataFrame (any number) matching the DDL schema in ``columns``.
    """

    model: Model
    columns: str

    def __call__(
        self,
        spark: SparkSession,
        source: Source,
        scope: Scope = FULL_SCOPE,
        as_of: datetime = AS_OF,
        measures: Sequence[str] = METRICS,
    ) -> DataFrame:
        schema = StructType.fromDDL(f"repo_id bigint, metric string, {self.columns}")
        if len({name.lower() for name in schema.names}) < len(schema):
            raise ValueError(
                "a model's columns must differ from each other, and from repo_id and metric"
            )
        if unknown := set(measures) - set(METRICS):
            raise ValueError(
                f"there is no daily series of {', '.join(sorted(unknown))}"
            )
        history_window = HistoryWindow(as_of)
        model = self.model
        model_cols = schema.names[2:]
        days = pd.date_range(history_window.first, history_window.last, name="day")

        def iter_model_results(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
            input_rows = chain.from_iterable(
                batch.itertuples(index=False, name=None) for batch in batches
            )
            for (repo_id, measure), series_rows in groupby(
                input_rows, itemgetter(0, 1)
            ):
                series = np.zeros(len(days), np.int64)
                for _, _, day_offset, value in series_rows:
                    series[day_offset] = value
                try:
                    result_rows = _result_to_rows(
                        model(pd.Series(series, days, name=measure)), model_cols
                    )
                except Exception as error:
                    error.add_note(f"while modelling {measure} of repository {repo_id}")
                    raise
                yield from ((repo_id, measure, *row) for row in result_rows)

        def process_partition(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            results = iter_model_results(batches)
            while output_batch := list(islice(results, _RESULT_ROWS)):
                yield pd.DataFrame(output_batch, columns=schema.names, dtype=object)

        values = get_nonzero_daily_values(
            open_store(spark, source), scope, history_window
        ).where(col("metric").isin(*measures))
        values = values.select(
            "repo_id",
            "metric",
            datediff("day", lit(history_window.first)).alias("place"),
            "value",
        )
        # Series are small but can be expensive to model, so set the partition count to prevent AQE from coalescing.
        repartitioned = values.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "repo_id"
        )
        # Most series are sparse, so building a pandas DataFrame per series would cost more than running the model.
        return repartitioned.sortWithinPartitions("repo_id", "metric").mapInPandas(
            process_partition, schema
        )


def weekday_trend(series: pd.Series) -> dict[str, float]:
    """Fit per-weekday intercepts and a shared daily ``slope`` by least squares, and forecast the next two weeks' total."""
    values = series.to_numpy()
    days = np.arange(len(series))
    # The series has no gaps, so every weekday can be derived from the first date.
    weekdays = (series.index[0].dayofweek + days) % 7
    counts = np.bincount(weekdays)
    mean_values, mean_days = (
        np.bincount(weekdays, weights) / counts for weights in (values, days)
    )
    # Centering on the weekday means reduces the fit to a regression through the origin.
    centered_values = values - mean_values[weekdays]
    centered_days = days - mean_days[weekdays]
    slope = centered_values @ centered_days / (centered_days @ centered_days)
    future_days = len(series) + np.arange(FORECAST_DAYS)
    future_weekdays = (weekdays[0] + future_days) % 7
    fitted = {
        "slope": slope,
        "rmse": np.sqrt(np.mean((centered_values - slope * centered_days) ** 2)),
        "forecast": np.sum(
            mean_values[future_weekdays]
            + slope * (future_days - mean_days[future_weekdays])
        ),
    }
    return {
        "total": values.sum(),
        **{
            name: value if abs(value) >= _EPSILON else 0.0
            for name, value in fitted.items()
        },
    }


def _result_to_rows(
    result: Mapping[str, object] | pd.DataFrame, model_cols: Sequence[str]
) -> list[tuple]:
    rows = result.to_dict("records") if isinstance(result, pd.DataFrame) else [result]
    if rows and rows[0].keys() != set(model_cols):
        raise ValueError(
            f"the model declares {', '.join(model_cols)}, but returns {', '.join(map(str, rows[0]))}"
        )
    return [tuple(row[name] for name in model_cols) for row in rows]
