"""Data quality audits for ingestion: missing reviews, replayed reviews and unexpected fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, from_json

from thumbscope.functions.json_fields import (
    STRICT_JSON_OPTIONS,
    strip,
    with_json_object,
)
from thumbscope.operators.joins import lookup
from thumbscope.operators.selection import first_per_key
from thumbscope.plans.cleaning import REVIEW_FIELDS, parse_review_lines
from thumbscope.runtime import materialize
from thumbscope.schemas import REVIEWS
from thumbscope.sources.raw import app_id_from_file_name, is_review_file

RETAINED_PATHS = ("app_id", "author", *(field.path for field in REVIEW_FIELDS.values()))


def reconcile_manifest(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each game's manifest count with the records in its file.

    Reviews are written before they are counted, so a ``surplus`` is a harmless replay, while
    ``lost`` means that acknowledged writes are missing from storage.
    """
    counts_by_id = (
        parse_review_lines(lines, ["recommendationid"])
        .groupBy("app_id", "recommendationid", "is_corrupt")
        .count()
    )
    counts = counts_by_id.groupBy("app_id").agg(
        expr("sum(count) filter (where not is_corrupt) as n_records"),
        expr("count(recommendationid) as n_distinct"),
        expr("sum(count) filter (where is_corrupt) as n_corrupt"),
    )
    file_apps = (
        lines.filter(is_review_file())
        .select(app_id_from_file_name().alias("app_id"))
        .distinct()
    )
    verdict = """
        case
            when reviews_written is null then 'untracked'
            when n_records < reviews_written then 'lost'
            when n_records = reviews_written then 'match'
            else 'surplus'
        end
    """
    return (
        manifest.select("app_id", "status", "reviews_written")
        .join(file_apps.join(counts, "app_id", "left"), "app_id", "full")
        .fillna(0, subset=["n_records", "n_distinct", "n_corrupt"])
        .withColumn("verdict", expr(verdict))
    )


def replay_audit(deliveries: DataFrame) -> DataFrame:
    """Count the rows per game that deduplication keeps, drops, and drops despite changed content.

    Exact duplicates are aggregated into one *version* before any shuffle, and the review text is
    dropped after that aggregation.
    """
    versions = materialize(
        deliveries.filter("recommendationid is not null")
        .groupBy(*REVIEWS)
        .agg(F.min("delivery_id").alias("since"), count("*").alias("n"))
        .select("recommendationid", "app_id", "voted_up", "since", "n")
    )
    earliest = first_per_key(versions, ["recommendationid"], ["since"]).selectExpr(
        "recommendationid", "since as kept_since", "voted_up as kept_vote"
    )
    return (
        lookup(
            versions.filter("app_id is not null"),
            materialize(earliest),
            "recommendationid",
        )
        .groupBy("app_id")
        .agg(
            expr("sum(n) as n_rows"),
            expr("count_if(since = kept_since) as n_kept"),
            expr("sum(n) - count_if(since = kept_since) as n_dropped"),
            expr("sum(if(since = kept_since, 0, n)) as n_changed"),
            expr("sum(if(voted_up != kept_vote, n, 0)) as n_flipped"),
        )
    )


def field_inventory(lines: DataFrame) -> DataFrame:
    """List every top-level and author field of the raw reviews, and whether cleaning keeps it."""

    def get_paths(nulls_only: bool) -> Column:
        def keys_sql(map_col: str) -> str:
            map_expr = (
                f"map_filter({map_col}, (k, v) -> v is null)" if nulls_only else map_col
            )
            return f"coalesce(map_keys({map_expr}), array())"

        return expr(
            f"array_union({keys_sql('top')}, transform({keys_sql('author')}, k -> 'author.' || k))"
        )

    authors = from_json(
        strip(col("line")), "author map<string, string>", STRICT_JSON_OPTIONS
    )
    parsed = (
        with_json_object(
            lines.filter(is_review_file()), "line", "map<string, string>", "top"
        )
        .filter("top is not null")
        .select("top", authors["author"].alias("author"))
    )
    # Most records share one of a few schemas, so aggregate by schema before exploding.
    schema_counts = materialize(
        parsed.groupBy(
            get_paths(False).alias("present"), get_paths(True).alias("nulls")
        ).count()
    )
    n_records = schema_counts.agg(F.sum("count")).scalar()
    return (
        schema_counts.withColumn("field_path", explode("present"))
        .groupBy("field_path")
        .agg(
            expr("sum(count) as n_present"),
            expr("sum(if(array_contains(nulls, field_path), count, 0)) as n_null"),
        )
        .withColumn("n_absent", n_records - col("n_present"))
        .withColumn("kept", col("field_path").isin(*RETAINED_PATHS))
    )
