"""Identity validation: check that each catalog entry's app ID resolves to the expected game.

A mistyped ID would silently add another game's reviews to the corpus, so a game's reviews are
ingested only after the store title for its ID has been compared with the expected title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat,
    expr,
    from_json,
    lit,
    regexp_replace,
    replace,
    when,
)

from thumbscope.functions.json_fields import (
    BOOLEAN,
    STRICT_JSON_OPTIONS,
    TEXT,
    BIGINT,
    Field,
    object_text,
    quote_fractions,
    build_schema,
    strip,
    cast_fields,
    unquote_fractions,
    with_json_object,
)
from thumbscope.functions.titles import is_edition, normalize_title, title_ratio
from thumbscope.operators.joins import prefiltered_join, lookup
from thumbscope.operators.selection import first_per_key, last_per_key
from thumbscope.operators.title_search import best_matches
from thumbscope.runtime import materialize

# Minimum similarity for two normalized titles to be treated as the same game.
MATCH_THRESHOLD = 0.85

_LISTING_FIELDS = {
    "name": Field("name", TEXT),
    "type": Field("type", TEXT),
    "is_free": Field("is_free", BOOLEAN),
    "price_final_cents": Field("price_overview.final", BIGINT),
}
# Responses are keyed by the requested app ID. A fixed placeholder key allows a static schema.
_APP_ID_PLACEHOLDER = "asked_4be9a07c31d85f62"


def _replace_app_id_keys(body: Column) -> Column:
    """Replace JSON keys equal to the row's ``app_id`` with the placeholder; values are unchanged."""
    quoted_id = concat(lit('"'), col("app_id").cast("string"), lit('"'))
    placeholder = f'"{_APP_ID_PLACEHOLDER}"'
    return regexp_replace(
        replace(body, quoted_id, lit(placeholder)), rf"{placeholder}(?!\s*:)", quoted_id
    )


def _extract_original_listing(rekeyed_body: Column) -> Column:
    schema = f"{_APP_ID_PLACEHOLDER} struct<data: string>"
    data = from_json(quote_fractions(strip(rekeyed_body)), schema, STRICT_JSON_OPTIONS)[
        _APP_ID_PLACEHOLDER
    ]["data"]
    listing = unquote_fractions(object_text(data))
    return replace(listing, lit(_APP_ID_PLACEHOLDER), col("app_id").cast("string"))


def parse_detail_responses(responses: DataFrame) -> DataFrame:
    """Extract the store ``listing`` from each response, as JSON and as selected typed fields.

    ``outcome`` is ``ok`` or the reason the listing is missing: ``unreadable``, ``id_absent``,
    ``unsuccessful`` or ``no_data``.
    """
    entry_schema = (
        f"struct<success: boolean, data: {build_schema(_LISTING_FIELDS.values())}>"
    )
    rekeyed = responses.withColumn("body", _replace_app_id_keys(col("body")))
    parsed = with_json_object(
        rekeyed,
        "body",
        f"struct<{_APP_ID_PLACEHOLDER}: {entry_schema}, _seal: string>",
        "_json",
    )
    outcome_expr = f"""
        case
            when _json is null then 'unreadable'
            when _json.{_APP_ID_PLACEHOLDER} is null then 'id_absent'
            when _json.{_APP_ID_PLACEHOLDER}.success is not true then 'unsuccessful'
            when _json.{_APP_ID_PLACEHOLDER}.data is null then 'no_data'
            else 'ok'
        end as outcome
    """
    fields = {"listing": _extract_original_listing(col("body"))}
    fields |= cast_fields(f"_json.{_APP_ID_PLACEHOLDER}.data", _LISTING_FIELDS)
    return parsed.selectExpr("*", outcome_expr).select(
        "response_id",
        "app_id",
        "outcome",
        *(
            when(col("outcome") == "ok", value).alias(name)
            for name, value in fields.items()
        ),
    )


def _extract_store_titles(responses: DataFrame) -> DataFrame:
    """Extract ``actual_name`` per response: null if there is no listing, empty if it has no name."""
    return parse_detail_responses(responses).selectExpr(
        "app_id",
        "response_id",
        "outcome != 'unreadable' as is_readable",
        "if(outcome = 'ok', coalesce(name, ''), null) as actual_name",
    )


def get_latest_store_titles(responses: DataFrame) -> DataFrame:
    """Return the title from the latest readable response for each requested app ID.

    ``actual_name`` is the raw title (null if there is no listing); ``actual`` is its normalized form.
    """
    latest = last_per_key(
        _extract_store_titles(responses), ["app_id"], ["is_readable", "response_id"]
    )
    return latest.drop("is_readable").withColumn(
        "actual", normalize_title(col("actual_name"))
    )


def _compare_titles(catalog: DataFrame, titles: DataFrame, how: str) -> DataFrame:
    expected = col("expected")
    actual = col("actual")
    return (
        lookup(catalog.select("entry_no", "app_id", "name"), titles, "app_id", how)
        .withColumn("expected", normalize_title(col("name")))
        .withColumns(
            {
                "ratio": title_ratio(expected, actual),
                "is_edition": is_edition(expected, actual),
            }
        )
    )


def score_name_pairs(catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """Score each catalog entry's title against every landed listing for its app ID."""
    titles = _extract_store_titles(responses).withColumn(
        "actual", normalize_title(col("actual_name"))
    )
    listing_titles = materialize(titles).filter("actual_name is not null")
    scored_pairs = _compare_titles(catalog, listing_titles, "inner")
    return scored_pairs.select("entry_no", "response_id", "ratio", "is_edition")


def _classify_title_matches(
    catalog: DataFrame, store_titles: DataFrame, threshold: float
) -> DataFrame:
    matched_by_expr = f"""
        case
            when actual_name is null then null
            when expected = '' and actual = '' then 'empty'
            when ratio >= {threshold}D then 'ratio'
            when is_edition then 'edition'
        end
    """
    return (
        _compare_titles(catalog, store_titles, "left")
        .withColumn("matched_by", expr(matched_by_expr))
        .selectExpr(
            "entry_no",
            "app_id",
            "name",
            "nvl2(matched_by, 'ok', nvl2(actual_name, 'mismatch', 'no_data')) as guard_status",
            "actual_name",
            "nvl2(actual_name, ratio, null) as guard_ratio",
            "matched_by",
            "response_id",
            "expected",
        )
    )


def verify_catalog_ids(
    catalog: DataFrame, responses: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Label each catalog entry ``ok``, ``mismatch`` or ``no_data`` and materialize the result.

    ``matched_by`` indicates how reliable an ``ok`` is: ``ratio``, ``edition`` (which also matches
    sequels), or ``empty`` (both titles normalize to an empty string). ``response_id`` identifies
    the response used, and is null if the app ID was never requested.
    """
    store_titles = materialize(get_latest_store_titles(responses))
    return materialize(
        _classify_title_matches(catalog, store_titles, threshold).drop("expected")
    )


def verified_games(verdicts: DataFrame) -> DataFrame:
    """Return the distinct games with an ``ok`` entry, each with the response that verified it."""
    verified = verdicts.filter("guard_status = 'ok'").select("app_id", "response_id")
    return materialize(verified.distinct())


def deduplicate_verdicts(verdicts: DataFrame) -> DataFrame:
    """Deduplicate by game, keeping the first ``ok`` entry, or the last entry if none is ``ok``."""
    is_failed = col("guard_status") != "ok"
    sort_key = when(is_failed, bitwise_not("entry_no")).otherwise(col("entry_no"))
    return first_per_key(verdicts, ["app_id"], [is_failed, sort_key])


def get_verified_listings(verified: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the ``listing`` of each verified game, excluding all other listings."""
    verified_responses = prefiltered_join(
        responses, verified.select("response_id"), "response_id"
    )
    return parse_detail_responses(verified_responses).select("app_id", "listing")


def filter_to_verified_games(df: DataFrame, verified: DataFrame) -> DataFrame:
    """Filter rows, such as reviews or pages, to those of verified games."""
    return lookup(df, verified.select("app_id"), "app_id", "left_semi").select(
        *df.columns
    )


def suggest_ids(
    catalog: DataFrame, responses: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Suggest the best matching listing for each requested entry that failed identity validation.

    Suggestions must pass the same title check, which rules out the entry's own listing.
    """
    store_titles = materialize(get_latest_store_titles(responses))
    verdicts = materialize(_classify_title_matches(catalog, store_titles, threshold))
    failed_entries = verdicts.filter(
        "guard_status != 'ok' and response_id is not null"
    ).select("entry_no", "app_id", "expected")
    candidates = store_titles.selectExpr("actual", "app_id as match_id", "actual_name")
    matches = materialize(best_matches(failed_entries, candidates, threshold))
    return lookup(failed_entries, matches, "expected", "left").selectExpr(
        "entry_no",
        "app_id",
        "match_id as suggested_app_id",
        "actual_name suggested_name",
        "ratio",
    )
