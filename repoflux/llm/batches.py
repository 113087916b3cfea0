"""How many rows of a table a Python task holds at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Whole texts are handed over in batches; this many of them stay small beside an executor.
ROWS = 500
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def keep_batches_small(spark: SparkSession) -> None:
    """Lower the session's Arrow batches to ``ROWS`` rows; a smaller setting stays."""
    if not 0 < int(spark.conf.get(_SETTING)) <= ROWS:
        spark.conf.set(_SETTING, str(ROWS))
