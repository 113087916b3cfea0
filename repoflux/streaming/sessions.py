"""Landing runs kept current while landed rows stream in, in any order.

The narrow columns that sessions need are kept by landing day, and the sessions in a table
of their own. A micro-batch turns the rows of its days into intervals; where these come
within the gap of stored sessions, all of them become one session, which is counted anew
from its rows. So a late row can extend a session, open one or join several, and the
sessions that were joined are gone. Nothing depends on how late a row arrives, and a
micro-batch that is replayed after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repoflux.operators import timeline
from repoflux.sources import schemas
from repoflux.sources.store import materialize, read_or_empty, seed_table
from repoflux.streaming.days import landed_days, run_day_stream

ATTEMPTS = T.StructType(
    [schemas.SEARCH_PAGES[name] for name in ("fetch_date", "query", "page", "attempt", "landed_at")]
    + [T.StructField("landed_day", T.DateType())]
)
SESSIONS = "session_start timestamp, session_end timestamp, attempts bigint, searches bigint, days bigint"


def _attempts(pages: DataFrame) -> DataFrame:
    dated = pages.where("landed_at IS NOT NULL").withColumn("landed_day", F.to_date("landed_at"))
    return dated.select(*ATTEMPTS.fieldNames())


def stream_sessions(
    spark: SparkSession,
    source: str,
    state: str,
    gap_seconds: int,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the landing runs of ``source`` in ``state``/sessions current.

    Rows without a landing time belong to no session.
    """
    landing, target = f"{state}/landing", f"{state}/sessions"

    def on_days(days: list) -> None:
        stored = read_or_empty(spark, target, SESSIONS)
        arrived = timeline.sessionize(
            landed_days(spark, landing, ATTEMPTS, days, "landed_day"), "landed_at", gap_seconds
        )
        intervals = arrived.groupBy("session_start").agg(F.max("landed_at").alias("session_end"))
        joined = timeline.join_intervals(
            stored.withColumn("is_new", F.lit(False)).unionByName(
                intervals.withColumn("is_new", F.lit(True)), allowMissingColumns=True
            ),
            gap_seconds,
        )
        # One row per landing run, so few that their days can be listed.
        joined = materialize(joined)
        changed = joined.where("is_new").select("joined_start", "joined_end").distinct()
        span = F.sequence(F.to_date("joined_start"), F.to_date("joined_end"))
        touched = [r[0] for r in changed.select(F.explode(span)).distinct().collect()]
        # Sessions that reach out of these days are cut short here, but none of them changed.
        recounted = timeline.landing_sessions(
            landed_days(spark, landing, ATTEMPTS, touched, "landed_day"), gap_seconds
        ).join(changed, F.col("session_start") == F.col("joined_start"), "left_semi")
        unchanged = joined.where("NOT is_new").join(changed, "joined_start", "left_anti")
        columns = stored.columns
        seed_table(unchanged.select(columns).unionByName(recounted.select(columns)), target, None)

    run_day_stream(
        spark, source, schemas.SEARCH_PAGES, state, on_days, "landed_day", max_files_per_trigger, _attempts
    )
    return read_or_empty(spark, target, SESSIONS)
