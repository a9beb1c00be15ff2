"""Parse raw lines and documents into the typed ``reviews`` and ``games`` tables.

Only the fields listed here are ever parsed, so the authors' display names, avatars and profile
links cannot reach a processed table.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    struct,
    transform,
    try_to_date,
    try_variant_get,
    when,
)

from thumbscope.functions.json_fields import (
    BOOLEAN,
    IDENTIFIER,
    FIELD_TYPE_BY_SQL_TYPE,
    DOUBLE,
    TEXT,
    BIGINT,
    Field,
    FieldType,
    is_blank,
    with_json_fields,
)
from thumbscope.operators.selection import first_per_key
from thumbscope.runtime import Stage, materialize
from thumbscope.schemas import AUTHOR_COLUMNS, GAMES, REVIEWS
from thumbscope.sources.raw import (
    app_id_from_file_name,
    is_metadata_file,
    is_review_file,
)

_IDENTIFIERS = ("recommendationid", "steamid")

REVIEW_FIELDS = {
    name: Field(
        f"author.{name}" if name in AUTHOR_COLUMNS else name,
        IDENTIFIER if name in _IDENTIFIERS else FIELD_TYPE_BY_SQL_TYPE[sql_type],
    )
    for name, sql_type in REVIEWS.items()
    if name != "app_id"
}

# Release date formats used by the store, each mapped to the regex its input must match.
RELEASE_DATE_STYLES = {
    "MMM d, yyyy": r"[A-Za-z]{3} \d\d?, \d{4}",
    "d MMM, yyyy": r"\d\d? [A-Za-z]{3}, \d{4}",
    "MMMM d, yyyy": r"[A-Za-z]{4,9} \d\d?, \d{4}",
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
}


def parse_release_date(text: Column) -> Column:
    """Parse a valid date in one of the store's formats; return null for text like "Coming soon"."""
    return coalesce(
        *(
            when(text.rlike(rf"^{pattern}\z"), try_to_date(text, date_format))
            for date_format, pattern in RELEASE_DATE_STYLES.items()
        )
    )


def _genre_names(genres: Column) -> Column:
    names = transform(
        genres,
        lambda genre: TEXT.convert(try_variant_get(genre, "$.description", "variant")),
    )
    return coalesce(names, array().cast("array<string>"))


_DOLLARS = FieldType(DOUBLE.parsed_as, lambda cents: DOUBLE.convert(cents) / 100)
_RELEASE_DATE = FieldType("string", parse_release_date)
_GENRES = FieldType("array<variant>", _genre_names)

# Maps each column of the games table to its JSON path and type in a metadata document.
GAME_FIELDS = {
    "app_id": Field("app_id", BIGINT),
    "name": Field("appdetails.name", TEXT),
    "type": Field("appdetails.type", TEXT),
    "is_free": Field("appdetails.is_free", BOOLEAN),
    "required_age": Field("appdetails.required_age", BIGINT),
    "price_final_usd": Field("appdetails.price_overview.final", _DOLLARS),
    "price_initial_usd": Field("appdetails.price_overview.initial", _DOLLARS),
    "discount_percent": Field("appdetails.price_overview.discount_percent", BIGINT),
    "genres": Field("appdetails.genres", _GENRES),
    "coming_soon": Field("appdetails.release_date.coming_soon", BOOLEAN),
    "metacritic_score": Field("appdetails.metacritic.score", BIGINT),
    "recommendations_total": Field("appdetails.recommendations.total", BIGINT),
    "platform_windows": Field("appdetails.platforms.windows", BOOLEAN),
    "platform_mac": Field("appdetails.platforms.mac", BOOLEAN),
    "platform_linux": Field("appdetails.platforms.linux", BOOLEAN),
    "total_positive": Field("query_summary.total_positive", BIGINT),
    "total_negative": Field("query_summary.total_negative", BIGINT),
    "total_reviews": Field("query_summary.total_reviews", BIGINT),
    "review_score": Field("query_summary.review_score", BIGINT),
    "review_score_desc": Field("query_summary.review_score_desc", TEXT),
    "release_date": Field("appdetails.release_date.date", _RELEASE_DATE),
}


def parse_review_lines(lines: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Parse the review files' non-blank lines, adding ``app_id``, ``is_corrupt`` and ``fields``.

    A line is corrupt unless it is exactly one JSON object. All fields of a corrupt line are null.
    """
    non_blank = lines.filter(is_review_file() & ~is_blank(col("line")))
    parsed = with_json_fields(
        non_blank, "line", {name: REVIEW_FIELDS[name] for name in fields}
    )
    derived_cols = {
        "app_id": app_id_from_file_name(),
        "is_corrupt": ~col("is_readable"),
    }
    return parsed.withColumns(derived_cols).drop("is_readable")


def review_records(lines: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Parse review lines, adding ``app_id`` and ``fields`` and dropping corrupt records."""
    return parse_review_lines(lines, fields).filter("not is_corrupt").drop("is_corrupt")


class CleaningResult(NamedTuple):
    """A typed ``table`` and the ``unreadable`` raw rows to quarantine."""

    table: DataFrame
    unreadable: DataFrame


def clean_reviews(lines: DataFrame, stage: Stage = materialize) -> CleaningResult:
    """Build the flat, typed review table, deduplicated to the first stored record of each review.

    The fetch may write a batch twice. Keeping the first record, by file name and then by line,
    makes such replays idempotent. Lines are parsed once: each corrupt line goes through the same
    aggregation under a unique key, and both outputs are filtered from the table ``stage`` persists.
    """
    order_cols = ["file_name", "line_id"]
    is_corrupt = col("is_corrupt")
    parsed = parse_review_lines(lines, REVIEW_FIELDS).select(
        *REVIEWS,
        *order_cols,
        when(is_corrupt, struct(*order_cols)).alias("corrupt_at"),
        when(is_corrupt, col("line")).alias("line"),
    )
    dedup_keys = ["recommendationid", "corrupt_at"]
    deduplicated = stage(
        first_per_key(parsed, dedup_keys, order_cols).drop(*order_cols)
    )
    return CleaningResult(
        deduplicated.filter("line is null").select(*REVIEWS),
        deduplicated.filter("line is not null").select("corrupt_at.*", "line"),
    )


def parse_game_docs(docs: DataFrame) -> DataFrame:
    """Parse the metadata documents, adding ``is_readable`` and the columns of the games table."""
    return with_json_fields(docs.filter(is_metadata_file()), "body", GAME_FIELDS)


def clean_games(docs: DataFrame) -> CleaningResult:
    """Build the typed games table, with one row per readable document, parsing each just once."""
    unreadable_body = when(~col("is_readable"), col("body"))
    parsed = materialize(parse_game_docs(docs).withColumn("body", unreadable_body))
    games = parsed.filter("is_readable").select(*GAMES)
    return CleaningResult(
        games, parsed.filter("not is_readable").select("file_name", "body")
    )
