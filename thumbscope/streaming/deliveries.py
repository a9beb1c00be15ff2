"""Streaming jobs over review deliveries, which arrive at least once and in ``delivery_id`` order.

Seen IDs are tracked in Spark's keyed state, and counts are stored as per-batch increments. The cost
of a micro-batch therefore depends on its own size, not on the size of the history.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, min_by, struct, when

from thumbscope.functions.measures import in_refund_window, utc_date
from thumbscope.operators.summaries import union_all
from thumbscope.operators.within_group import has_support, side_means, side_totals
from thumbscope.plans.contract import RowValidator
from thumbscope.plans.daily import daily_counts, build_daily_series
from thumbscope.runtime import materialize
from thumbscope.schemas import REVIEWS
from thumbscope.sources.store import Tables, TableStore
from thumbscope.streaming.sinks import StreamJob

_REVIEW_ID = "recommendationid"


def _with_first_seen_markers(deliveries: DataFrame) -> DataFrame:
    """Add one ``is_new`` marker row per review ID, in the batch where the ID first appears.

    ``dropDuplicates`` keeps an arbitrary row, so it is applied to the IDs only, and
    :func:`_deduplicate_new_reviews` selects the row to keep.
    """
    new_ids = deliveries.select(_REVIEW_ID).dropna().dropDuplicates()
    return union_all([deliveries, new_ids.withColumn("is_new", lit(True))])


def _deduplicate_new_reviews(batch: DataFrame) -> DataFrame:
    """Keep the earliest delivered row of each review that has an ``is_new`` marker in the batch."""
    value_cols = [name for name in batch.columns if name not in (_REVIEW_ID, "is_new")]
    arrival_order = when(col("is_new").isNull(), struct("delivery_id"))
    first_row = min_by(struct(*value_cols), arrival_order).alias("first")
    rows_with_id = batch.filter(col(_REVIEW_ID).isNotNull())
    deduplicated = rows_with_id.groupBy(_REVIEW_ID).agg(
        first_row, bool_or("is_new").alias("is_new")
    )
    return deduplicated.filter("is_new").select(_REVIEW_ID, "first.*")


def _sum_increments(store: TableStore, table: str, keys: Sequence[str]) -> DataFrame:
    """Sum the stored per-batch increments, grouped by ``keys``."""
    increments = store.read(table)
    sums = (F.sum(name).alias(name) for name in increments.columns if name not in keys)
    return increments.groupBy(*keys).agg(*sums)


_sum_daily_increments = partial(
    _sum_increments, table="daily", keys=["app_id", "review_day"]
)
_sum_side_increments = partial(_sum_increments, table="sides", keys=["app_id"])


def deduplicate(deliveries: DataFrame) -> StreamJob:
    """Write each review's first occurrence to ``reviews``, and null-ID rows to ``quarantine``."""

    def process_batch(batch: DataFrame) -> Tables:
        batch = materialize(batch)
        return {
            "reviews": _deduplicate_new_reviews(batch).select("delivery_id", *REVIEWS),
            "quarantine": batch.filter(col(_REVIEW_ID).isNull()).drop("is_new"),
        }

    return StreamJob(_with_first_seen_markers(deliveries), process_batch)


def track_daily_rate(deliveries: DataFrame) -> StreamJob:
    """Count deduplicated reviews per game and day in the ``daily`` table."""
    projected = deliveries.select(
        "delivery_id", _REVIEW_ID, "app_id", "timestamp_created", "voted_up"
    )
    return StreamJob(
        _with_first_seen_markers(projected),
        lambda batch: {"daily": daily_counts(_deduplicate_new_reviews(batch))},
        folds={"daily": _sum_daily_increments},
    )


def read_daily_rate(store: TableStore) -> DataFrame:
    """Read the current daily series from the output store of :func:`track_daily_rate`."""
    return build_daily_series(_sum_daily_increments(store))


def track_refund_gap(
    deliveries: DataFrame, published: DataFrame, seed_folder: str
) -> StreamJob:
    """Maintain the totals for each game's refund-window test in the ``sides`` table.

    On the first start, the required columns of the ``published`` reviews are copied to
    ``seed_folder``. This snapshot is processed in the first batch, ahead of all deliveries, to seed
    the deduplication state with its IDs. Reviews published later do not affect a restart.
    """
    columns = [_REVIEW_ID, "app_id", "playtime_at_review", "voted_up"]
    spark = deliveries.sparkSession
    seed_reviews = published.select(*columns)
    seed_store = TableStore(spark, seed_folder)
    if not seed_store.runs:
        seed_store.write({"reviews": seed_reviews})
    seed_stream = spark.readStream.schema(seed_reviews.schema).parquet(
        *seed_store.folders("reviews")
    )

    def process_batch(batch: DataFrame) -> Tables:
        new_reviews = _deduplicate_new_reviews(batch).withColumn(
            "is_streamed", col("delivery_id").isNotNull()
        )
        totals = side_totals(
            new_reviews, ["app_id", "is_streamed"], in_refund_window(), col("voted_up")
        )
        increments = totals.withColumn(
            "n_new", expr("if(is_streamed, n_true + n_false, 0)")
        )
        return {"sides": increments.drop("is_streamed", "rows_true", "rows_false")}

    stream = union_all(
        [deliveries.select("delivery_id", *columns), seed_stream.select(*columns)]
    )
    return StreamJob(
        _with_first_seen_markers(stream),
        process_batch,
        folds={"sides": _sum_side_increments},
    )


def read_refund_gap(store: TableStore) -> DataFrame:
    """Read the qualifying games' current gaps from the output store of :func:`track_refund_gap`."""
    qualifying = (
        _sum_side_increments(store).filter(has_support()).withColumns(side_means(100.0))
    )
    return qualifying.selectExpr(
        "app_id",
        "n_true as n_under",
        "n_false as n_over",
        "n_new",
        "stat_false - stat_true as gap",
    )


def monitor_contract(deliveries: DataFrame, games: DataFrame) -> StreamJob:
    """Route valid rows to ``admitted`` and invalid rows to ``quarantine``.

    Contract violations are counted per landing day in ``faults``.
    """
    validator = RowValidator(games)

    def process_batch(batch: DataFrame) -> Tables:
        flagged = materialize(validator.flag(batch))
        violation_counts = flagged.groupBy(
            utc_date("landed_at").alias("landed_day")
        ).agg(
            expr("count(*) as n_rows"),
            expr("count_if(has_null_key) as n_null_key"),
            expr("count_if(is_orphan) as n_orphan"),
            expr("count_if(out_of_range) as n_range"),
            expr("count_if(timestamp_created > landed_at) as n_future"),
            expr("count_if(reason is null) as n_admitted"),
        )
        return {
            "admitted": flagged.filter("reason is null").select(*batch.columns),
            "quarantine": flagged.filter("reason is not null").select(
                *batch.columns, "reason"
            ),
            "faults": violation_counts,
        }

    return StreamJob(deliveries, process_batch, folds={"faults": read_faults})


def read_faults(store: TableStore) -> DataFrame:
    """Read the total counts per landing day from the output store of :func:`monitor_contract`."""
    return _sum_increments(store, "faults", ["landed_day"])
