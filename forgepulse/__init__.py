"""Community-health analytics for software repositories, on Apache Spark.

Every job and metric is a function ``f(spark, source, ...)`` that returns a DataFrame. ``source`` is a
directory of Parquet tables, or a :class:`Store` when the job's output should be persisted for downstream jobs.
"""

from forgepulse.scope import Scope
from forgepulse.settings import VERSION
from forgepulse.sources.store import Store

__all__ = ["Scope", "Store"]
__version__ = VERSION
