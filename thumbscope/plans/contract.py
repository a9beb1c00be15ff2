"""Data contract checks that the reviews and games tables must pass before publishing.

A rule is *hard* if violating it would silently corrupt the analyses: missing columns, null or
duplicate keys, reviews of unknown games, empty tables. A *soft* rule only warns, because the value
is suspicious but may be valid. Rules on missing columns are skipped, since missing columns are
reported separately.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    expr,
    greatest,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from thumbscope.functions.rates import nan_to_null, total
from thumbscope.operators.joins import Lookup
from thumbscope.operators.summaries import merge_summaries, stack, union_all
from thumbscope.plans.pages import SAMPLE_CAP, TOTALS

HARD_RULES = ("required", "not_null", "unique", "orphans", "empty")
SOFT_RULES = ("range", "ceiling", "totals", "future")

_NON_NEGATIVE = (0, float("inf"))
_FINDING_KEYS = ("rule_name", "severity", "table_name", "column_name")


@dataclass(frozen=True)
class TableRules:
    """A table's unique key, required and non-nullable columns, and inclusive bounds."""

    key: str
    required: tuple[str, ...]
    filled: tuple[str, ...]
    bounds: Mapping[str, tuple[float, float]]


# Column and range constraints for each processed table.
REVIEW_RULES = TableRules(
    key="recommendationid",
    required=(
        "app_id",
        "recommendationid",
        "language",
        "review",
        "voted_up",
        "timestamp_created",
        "weighted_vote_score",
        "steamid",
        "num_games_owned",
        "playtime_forever",
        "playtime_at_review",
    ),
    filled=("app_id", "recommendationid", "language"),
    bounds={
        "weighted_vote_score": (0, 1),
        "playtime_forever": _NON_NEGATIVE,
        "playtime_at_review": _NON_NEGATIVE,
        "votes_up": _NON_NEGATIVE,
        "votes_funny": _NON_NEGATIVE,
        "comment_count": _NON_NEGATIVE,
    },
)

GAME_RULES = TableRules(
    key="app_id",
    required=("app_id", "name", *TOTALS),
    filled=("app_id",),
    bounds={
        "review_score": (0, 9),
        "metacritic_score": (0, 100),
        **dict.fromkeys(TOTALS, _NON_NEGATIVE),
        "price_final_usd": _NON_NEGATIVE,
    },
)


def _column_or_null(table: DataFrame, name: str, sql_type: str = "double") -> Column:
    """Return the column with NaN replaced by null, or a null literal if it is missing."""
    dtype = dict(table.dtypes).get(name)
    if dtype is None:
        return lit(None).cast(sql_type)
    return nan_to_null(col(name)) if dtype in ("double", "float") else col(name)


def _out_of_bounds(table: DataFrame, rules: TableRules) -> dict[str, Column]:
    """Return an expression per bounded column: its value if out of range, otherwise null."""
    violations = {}
    for name, (low, high) in rules.bounds.items():
        value = f"nanvl(try_cast({name if name in table.columns else 'null'} as double), null)"
        violations[name] = expr(
            f"if({value} between {low} and double('{high}'), null, {value})"
        )
    return violations


def check_structure(table: DataFrame, rules: TableRules) -> DataFrame:
    """Report the presence, null count and failure status of each required column."""

    def build_column_checks(name: str) -> dict[str, Column]:
        present = lit(name in table.columns)
        return {
            "present": present,
            "n_null": when(present, count_if(_column_or_null(table, name).isNull())),
            "must_be_filled": lit(name in rules.filled),
        }

    checks = table.agg(
        stack(
            "column_name", {name: build_column_checks(name) for name in rules.required}
        )
    )
    return checks.withColumn(
        "failed", expr("not present or (must_be_filled and n_null > 0)")
    )


def check_ranges(table: DataFrame, rules: TableRules) -> DataFrame:
    """Count out-of-range values per column and report the smallest as an ``example``."""
    aggregates = {
        name: {"n_failed": count(invalid_value), "example": F.min(invalid_value)}
        for name, invalid_value in _out_of_bounds(table, rules).items()
    }
    return table.agg(stack("column_name", aggregates))


def repeated_keys(table: DataFrame, rules: TableRules) -> DataFrame:
    """Return duplicate non-null keys with their row counts."""
    keys = table.select(
        _column_or_null(table, rules.key).cast("string").alias("key_value")
    ).dropna()
    return (
        keys.groupBy("key_value").agg(count("*").alias("n_rows")).filter("n_rows > 1")
    )


def _game_ids(table: DataFrame) -> DataFrame:
    return table.select(_column_or_null(table, "app_id", "bigint").alias("app_id"))


def orphan_games(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Return reviewed game IDs missing from the games table, with their ``n_reviews``."""
    review_counts = (
        _game_ids(reviews).dropna().groupBy("app_id").agg(count("*").alias("n_reviews"))
    )
    return review_counts.join(_game_ids(games).distinct(), "app_id", "left_anti")


def check_row_counts(
    reviews: DataFrame, games: DataFrame, cap: int = SAMPLE_CAP
) -> DataFrame:
    """Flag an empty table as a failure, and more than ``cap * n_games`` reviews as a warning."""
    n_games = count_distinct("app_id")
    return merge_summaries(
        reviews.agg(count("*").alias("review_rows")),
        _game_ids(games).agg(
            count("*").alias("game_rows"),
            n_games.alias("n_games"),
            (n_games * cap).alias("row_ceiling"),
        ),
    ).selectExpr(
        "*",
        "review_rows = 0 or game_rows = 0 as hard_failure",
        "game_rows > 0 and review_rows > row_ceiling as over_ceiling",
    )


def _totals_excess(games: DataFrame) -> Column:
    if not set(TOTALS) <= set(games.columns):
        return lit(0)
    positive, negative, overall = (
        f"coalesce(try_cast({name} as decimal(20)), 0)" for name in TOTALS
    )
    return expr(f"{positive} + {negative} - {overall}")


def inconsistent_totals(games: DataFrame) -> DataFrame:
    """Return games whose positive plus negative counts exceed the total, with the ``excess``."""
    excess = _totals_excess(games)
    return games.filter(excess > 0).withColumn("excess", excess.try_cast("bigint"))


def _created_at(reviews: DataFrame) -> Column:
    return _column_or_null(reviews, "timestamp_created", "timestamp").try_cast(
        "timestamp"
    )


def _is_future(reviews: DataFrame, as_of: datetime | None) -> Column:
    return _created_at(reviews) > (current_timestamp() if as_of is None else lit(as_of))


def check_future(reviews: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Count reviews dated after ``as_of`` (default: now), which suggest a clock or parse error."""
    created_at = _created_at(reviews)
    is_future = _is_future(reviews, as_of)
    return reviews.agg(
        count(created_at).alias("n_checked"),
        count_if(is_future).alias("n_future"),
        F.max(when(is_future, created_at)).alias("latest_created"),
    )


def _finding(
    rule: str,
    column: str | None,
    key: Column | None = None,
    value: Column | None = None,
) -> Column:
    return struct(
        lit(rule).alias("rule_name"),
        lit(column).cast("string").alias("column_name"),
        lit(key).cast("string").alias("key_value"),
        lit(value).cast("double").alias("bad_value"),
    )


def _row_findings(
    table: DataFrame, rules: TableRules, extra_check: Column
) -> DataFrame:
    """Count violations of all row-level rules in a single table scan."""
    not_null_cols = (name for name in rules.filled if name in table.columns)
    null_checks = (
        when(_column_or_null(table, name).isNull(), _finding("not_null", name))
        for name in not_null_cols
    )
    range_checks = (
        when(invalid_value.isNotNull(), _finding("range", name, value=invalid_value))
        for name, invalid_value in _out_of_bounds(table, rules).items()
    )
    findings = table.select(
        inline(array(*null_checks, *range_checks, extra_check))
    ).filter("rule_name is not null")
    return findings.groupBy(*findings.columns).agg(count("*").alias("n_failed"))


def _to_findings(df: DataFrame, finding: Column, count_col: str) -> DataFrame:
    return df.withColumn("finding", finding).selectExpr(
        "finding.*", f"{count_col} as n_failed"
    )


def contract_findings(
    reviews: DataFrame,
    games: DataFrame,
    cap: int = SAMPLE_CAP,
    as_of: datetime | None = None,
    table_names: tuple[str, str] = ("reviews", "games"),
    review_ids: DataFrame | None = None,
) -> DataFrame:
    """Evaluate all rules in one job and return every violation.

    Returns one row per violated ``rule_name``, ``table_name``, ``column_name`` and failing
    ``key_value`` or ``bad_value``, with its ``severity`` and failing row count, ``n_failed``.
    Pass the bucketed ``review_ids`` index to detect duplicate review IDs without a shuffle.
    """
    future_check = when(
        _is_future(reviews, as_of), _finding("future", "timestamp_created")
    )
    game_id = _column_or_null(games, "app_id", "bigint")
    totals_check = when(
        _totals_excess(games) > 0, _finding("totals", "total_reviews", game_id)
    )
    orphan_finding = _finding("orphans", "app_id", col("app_id"))
    finding_dfs = [
        (
            table_names[0],
            _to_findings(orphan_games(reviews, games), orphan_finding, "n_reviews"),
        )
    ]
    table_checks = [
        (table_names[0], when(col("over_ceiling"), _finding("ceiling", None)))
    ]
    review_ids = reviews if review_ids is None else review_ids
    for name, table, keys, rules, extra_check, row_count_col in (
        (
            table_names[0],
            reviews,
            review_ids,
            REVIEW_RULES,
            future_check,
            "review_rows",
        ),
        (table_names[1], games, games, GAME_RULES, totals_check, "game_rows"),
    ):
        duplicate_finding = _finding("unique", rules.key, col("key_value"))
        finding_dfs.append((name, _row_findings(table, rules, extra_check)))
        finding_dfs.append(
            (
                name,
                _to_findings(repeated_keys(keys, rules), duplicate_finding, "n_rows"),
            )
        )
        table_checks.append(
            (name, when(col(row_count_col) == 0, _finding("empty", None)))
        )
        table_checks += [
            (name, _finding("required", c))
            for c in rules.required
            if c not in table.columns
        ]

    table_check_array = array(
        *(finding.withField("table_name", lit(name)) for name, finding in table_checks)
    )
    table_findings = check_row_counts(reviews, games, cap).select(
        inline(array_compact(table_check_array))
    )
    findings = union_all(
        [
            *(df.withColumn("table_name", lit(name)) for name, df in finding_dfs),
            table_findings.withColumn("n_failed", lit(1)),
        ]
    )
    severity = when(col("rule_name").isin(*HARD_RULES), "hard").otherwise("soft")
    return findings.withColumn("severity", severity).select(
        *_FINDING_KEYS, "key_value", "bad_value", "n_failed"
    )


def _violation_count() -> Column:
    """Count one violation per failing row, or per key for duplicate and orphaned keys."""
    return when(col("rule_name").isin("unique", "orphans"), 1).otherwise(
        col("n_failed")
    )


def violations_by_column(findings: DataFrame) -> DataFrame:
    """Count violations per rule, table and column, with the min and max values as ``examples``."""
    examples = (
        coalesce(agg_fn("key_value"), agg_fn("bad_value").cast("string"))
        for agg_fn in (F.min, F.max)
    )
    return findings.groupBy(*_FINDING_KEYS).agg(
        F.sum(_violation_count()).alias("n_failed"),
        array_distinct(array_compact(array(*examples))).alias("examples"),
    )


def contract_report(
    reviews: DataFrame,
    games: DataFrame,
    cap: int = SAMPLE_CAP,
    as_of: datetime | None = None,
) -> DataFrame:
    """Evaluate all rules in one job, returning ``n_failed`` per rule and the overall ``passed``."""
    failures = contract_findings(reviews, games, cap, as_of).agg(
        *(
            total(when(col("rule_name") == rule, _violation_count())).alias(rule)
            for rule in HARD_RULES + SOFT_RULES
        )
    )
    rule_results = {
        rule: {"severity": lit(severity), "n_failed": col(rule)}
        for severity, rules in (("hard", HARD_RULES), ("soft", SOFT_RULES))
        for rule in rules
    }
    passed = greatest(*HARD_RULES) == 0
    return failures.select(stack("rule_name", rule_results), passed.alias("passed"))


class RowValidator:
    """Apply row-level contract rules to batches whose reviews are accepted individually."""

    def __init__(self, games: DataFrame):
        known_games = (
            games.select("app_id").distinct().withColumn("_is_known", lit(True))
        )
        self._games = Lookup(known_games, "app_id")

    def flag(self, reviews: DataFrame) -> DataFrame:
        """Add ``has_null_key``, ``is_orphan``, ``out_of_range`` and a hard-failure ``reason``."""
        null_checks = {
            f"null_{name}": col(name).isNull() for name in REVIEW_RULES.filled
        }
        is_orphan = col("app_id").isNotNull() & col("_is_known").isNull()
        hard_checks = null_checks | {"orphan": is_orphan}
        reason = concat_ws(
            ",", *(when(failed, name) for name, failed in hard_checks.items())
        )
        invalid_value = coalesce(*_out_of_bounds(reviews, REVIEW_RULES).values())
        return self._games.join(reviews, "left").select(
            *reviews.columns,
            reduce(or_, null_checks.values()).alias("has_null_key"),
            is_orphan.alias("is_orphan"),
            invalid_value.isNotNull().alias("out_of_range"),
            nullif(reason, lit("")).alias("reason"),
        )
