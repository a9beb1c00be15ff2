"""Studies for the analysis and report, each with a one-row summary and supporting tables.

Each study scans the reviews at most twice. Counts and rates come from a pre-aggregated table in
which measures are rounded down to the bucket boundaries the study needs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    timestamp_seconds,
    unix_date,
    when,
)

from thumbscope.functions import measures as m
from thumbscope.functions.rates import count_rows, rate
from thumbscope.operators.distributions import quantiles
from thumbscope.operators.summaries import (
    preaggregate,
    preaggregate_views,
    merge_summaries,
    union_all,
    select_views,
)
from thumbscope.plans import corpus, daily, findings, shapes
from thumbscope.plans.games import rank_correlations
from thumbscope.runtime import materialize, materialize_all, run_concurrently


class Study(NamedTuple):
    """A one-row ``summary`` and the named ``tables`` that support its charts and findings."""

    summary: DataFrame
    tables: dict[str, DataFrame]


def _summarize_consistency(gaps: DataFrame, *extra_cols: str) -> DataFrame:
    return findings.summarize_gap_consistency(gaps).select(
        "n_games", "n_holding", *extra_cols, "median_gap"
    )


def _playtime_bucket_floor() -> Column:
    """Round playtime down to its bucket's lower bound; invalid negative values become -1."""
    return _bucket_floor_or_sentinel("playtime_at_review", m.PLAYTIME_EDGES)


def _library_bucket_floor() -> Column:
    """Round library size down to its bucket's lower bound; private profiles (0) stay separate."""
    return _bucket_floor_or_sentinel("num_games_owned", (0, *m.LIBRARY_EDGES))


def _bucket_floor_or_sentinel(column: str, edges: tuple[int, ...]) -> Column:
    return when(col(column) < 0, -1).otherwise(m.bucket_floor(col(column), edges))


def _is_selected_game(preaggregated: DataFrame, app_id: int | None) -> Column:
    return col("app_id") == lit(
        daily.find_most_reviewed_game(preaggregated) if app_id is None else app_id
    )


def _compute_early_access_contrast(
    reviews: DataFrame, game_count_col: str
) -> DataFrame:
    contrast = findings.compute_pooled_contrast(
        reviews, col("written_during_early_access")
    )
    return contrast.selectExpr(
        "rate_true as early_rate",
        "rate_false as other_rate",
        f"{game_count_col} as comparable_games",
    )


def analyze_methodology(reviews: DataFrame, games: DataFrame) -> Study:
    """Profile the corpus and use early access to show why pooled contrasts can mislead."""
    preaggregated = materialize(
        preaggregate(
            reviews, "app_id", "language", "voted_up", "written_during_early_access"
        )
    )
    languages = corpus.top_languages(preaggregated)
    sorted_languages = sort_array(collect_list(struct(-col("n_reviews"), "language")))
    summary = merge_summaries(
        corpus.overview(preaggregated).drop("n_games"),
        games.agg(count("*").alias("n_games")),
        languages.agg(sorted_languages["language"].alias("top_languages")),
        _compute_early_access_contrast(preaggregated, "testable_games"),
    ).select(
        "n_reviews",
        "n_games",
        "n_languages",
        "english_pct",
        "top_languages",
        "overall_rate",
        "early_rate",
        "other_rate",
        "comparable_games",
    )
    return Study(summary, {"top_languages": languages})


def build_refunder_profile(reviews: DataFrame, refunder_counts: DataFrame) -> DataFrame:
    """Summarize the refunder cohort's size, median playtime and recommend rate versus the rest."""
    refunded = col("refunded")
    voted_up = col("voted_up")
    cohort = reviews.agg(
        count_rows(reviews, refunded).alias("n_refunded"),
        rate(reviews, refunded).alias("refunded_pct"),
        rate(reviews, voted_up, refunded).alias("refunded_rate"),
        rate(reviews, voted_up, ~refunded).alias("kept_rate"),
    )
    median = quantiles(refunder_counts, []).selectExpr(
        "median as refunded_median_minutes"
    )
    return merge_summaries(cohort, median)


def analyze_refund_window(reviews: DataFrame) -> Study:
    """Analyze whether reviews written within the refund window have a lower recommend rate."""
    playtime = when(col("refunded"), col("playtime_at_review")).otherwise(
        _playtime_bucket_floor()
    )
    preaggregated = materialize(
        preaggregate(
            reviews, "app_id", "voted_up", "refunded", playtime_at_review=playtime
        )
    )
    gaps = findings.refund_gaps(preaggregated)
    refunder_counts = shapes.count_refunder_playtimes(preaggregated)
    in_window = m.in_refund_window()
    rates = corpus.pooled_rates(
        preaggregated,
        overall_rate=lit(True),
        under_rate=in_window,
        over_rate=~in_window,
    )
    return Study(
        merge_summaries(
            rates,
            _summarize_consistency(gaps),
            build_refunder_profile(preaggregated, refunder_counts),
        ),
        {
            "rate_by_playtime": corpus.rate_by_playtime(preaggregated),
            "gaps": gaps,
            "refunder_playtime": shapes.refund_playtime_histogram(refunder_counts),
        },
    )


def after_review(reviews: DataFrame) -> Study:
    """Analyze whether positive reviewers play longer after reviewing than negative reviewers."""
    gaps, playtime_counts = materialize_all(
        findings.after_review_gaps(reviews), shapes.count_playtime_after_review(reviews)
    )
    return Study(
        merge_summaries(
            shapes.compare_playtime_after_by_sentiment(playtime_counts),
            _summarize_consistency(gaps, "n_reversed"),
        ),
        {"gaps": gaps, "density": shapes.after_review_density(playtime_counts)},
    )


def review_length(reviews: DataFrame) -> Study:
    """Analyze whether negative reviews are longer, and whether outliers alone explain the gap."""
    gaps, length_counts = materialize_all(
        findings.length_gaps(reviews), shapes.count_review_lengths(reviews)
    )
    rank_test, winsorized, consistency = run_concurrently(
        reviews.sparkSession,
        lambda: materialize(shapes.length_rank_test(length_counts)),
        lambda: shapes.winsorized_medians(length_counts),
        lambda: _summarize_consistency(gaps),
    )
    by_sentiment = shapes.compare_length_by_sentiment(length_counts)
    return Study(
        merge_summaries(by_sentiment, rank_test.select("effect_size"), consistency),
        {
            "rank_test": rank_test,
            "winsorized_medians": winsorized,
            "density": shapes.length_density(length_counts),
            "gaps": gaps,
        },
    )


def analyze_library_size(reviews: DataFrame) -> Study:
    """Analyze whether public profiles with larger libraries have a lower recommend rate."""
    preaggregated = materialize(
        preaggregate(
            reviews, "app_id", "voted_up", num_games_owned=_library_bucket_floor()
        )
    )
    gaps = findings.library_gaps(preaggregated)
    buckets = corpus.rate_by_library(preaggregated)
    rate_drop = buckets.selectExpr(
        "min_by(rate, lo_games) - max_by(rate, lo_games) as drop_points"
    )
    return Study(
        merge_summaries(
            corpus.profile_privacy(preaggregated),
            rate_drop,
            _summarize_consistency(gaps),
        ),
        {"rate_by_library": buckets, "gaps": gaps},
    )


def _aggregate_scores_and_daily_votes(
    reviews: DataFrame, is_selected: Column
) -> DataFrame:
    """Pre-aggregate helpfulness scores for all games and daily votes for the selected game."""
    epoch_day = unix_date(m.utc_date("timestamp_created")).cast("bigint")
    return preaggregate(
        reviews,
        "weighted_vote_score",
        app_id=when(is_selected, col("app_id")),
        voted_up=when(is_selected, col("voted_up")),
        timestamp_created=when(
            is_selected, timestamp_seconds(epoch_day * m.SECONDS_PER_DAY)
        ),
    )


def analyze_rejected_hypotheses(
    reviews: DataFrame, games: DataFrame, dip_app_id: int | None = None
) -> Study:
    """Summarize the evidence on the rejected hypotheses and on one game's sentiment dip."""
    flag_cols = "voted_up", "written_during_early_access", "received_for_free"
    preaggregated = materialize(preaggregate(reviews, "app_id", "language", *flag_cols))
    scores_and_votes, correlations = run_concurrently(
        reviews.sparkSession,
        lambda: materialize(
            _aggregate_scores_and_daily_votes(
                reviews, _is_selected_game(preaggregated, dip_app_id)
            )
        ),
        lambda: materialize(rank_correlations(preaggregated, games)),
    )
    daily_rates = daily.daily_rate(scores_and_votes)
    is_free = col("received_for_free")
    summary = merge_summaries(
        _compute_early_access_contrast(preaggregated, "comparable_games"),
        corpus.pooled_rates(preaggregated, free_rate=is_free, paid_rate=~is_free),
        correlations.filter("basis = 'sample'").selectExpr(
            *(
                f"max(rho) filter (where factor = '{factor}') as {factor}_rho"
                for factor in ("price", "critic")
            )
        ),
        corpus.default_value_share(
            scores_and_votes, ["weighted_vote_score"]
        ).selectExpr("if(n_mode > 0, mode_pct, null) as score_mode_pct"),
        daily_rates.selectExpr("min(rate) as lowest_day_rate"),
    )
    by_language = corpus.vote_counts(preaggregated, "language").select(
        "language", "n_reviews", corpus.recommend_rate().alias("rate")
    )
    return Study(
        summary,
        {
            "daily_rate": daily_rates,
            "rate_by_language": by_language,
            "rank_correlations": correlations,
        },
    )


def _aggregate_report_views(reviews: DataFrame) -> DataFrame:
    """Pre-aggregate the game, language, cohort and measure views in one scan of the reviews."""
    bucket_cols = {
        "playtime_at_review": _playtime_bucket_floor(),
        "num_games_owned": _library_bucket_floor(),
    }
    views = {
        "games": ["app_id"],
        "languages": ["language"],
        "cohorts": ["voted_up", "refunded", *bucket_cols],
        **{measure: ["voted_up", measure] for measure in shapes.MEASURES},
    }
    return materialize(
        preaggregate_views(
            shapes.with_measures(reviews).withColumns(bucket_cols), views
        )
    )


def report_facts(reviews: DataFrame) -> DataFrame:
    """Compute the report's 14 headline metrics in one scan of the reviews."""
    views = _aggregate_report_views(reviews)
    voted_up = col("voted_up")
    games_owned = col("num_games_owned")
    is_cohort = col("view") == "cohorts"

    def select_median(measure: str, condition: Column) -> Column:
        return F.max(when((col("measure") == measure) & condition, col("median")))

    # A column is null outside its own view, so filtering on it implicitly selects that view.
    metrics = {
        "n": count_rows(views, is_cohort),
        "games": count("app_id"),
        "langs": count("language"),
        "overall": rate(views, voted_up, is_cohort),
        "sub2_rate": rate(views, voted_up, m.in_refund_window()),
        "over2_rate": rate(views, voted_up, ~m.in_refund_window()),
        "ref_rate": rate(views, voted_up, col("refunded")),
        "after_rec": m.minutes_to_hours(select_median("after", voted_up)),
        "after_non": m.minutes_to_hours(select_median("after", ~voted_up)),
        "stop_non": rate(views, col("after") < m.STOPPED_BELOW_MINUTES, ~voted_up),
        "len_pos": select_median("length", voted_up),
        "len_neg": select_median("length", ~voted_up),
        "vet_small": rate(
            views, voted_up, m.has_public_profile() & (games_owned < m.LIBRARY_EDGES[1])
        ),
        "vet_big": rate(views, voted_up, games_owned >= m.LIBRARY_EDGES[-1]),
    }
    medians = quantiles(
        shapes.extract_measure_counts(views, ["voted_up"]), ["measure", "voted_up"]
    )
    return union_all([views, medians]).agg(
        *(value.alias(name) for name, value in metrics.items())
    )


def compute_figure_series(
    reviews: DataFrame, dip_app_id: int | None = None
) -> DataFrame:
    """Compute the data series for the report's five figures, keyed by ``figure`` and ``label``."""

    def to_rate_series(df: DataFrame, label_col: str) -> DataFrame:
        return df.selectExpr(f"string({label_col}) as label", "rate as value")

    def unpivot_summary(summary: DataFrame) -> DataFrame:
        return summary.unpivot([], summary.columns, "label", "value")

    views = _aggregate_report_views(reviews)
    cohorts = select_views(views, "cohorts")
    measure_counts = shapes.extract_measure_counts(views, ["voted_up"])
    playtime_counts, length_stats = (
        measure_counts.filter(col("measure") == name) for name in shapes.MEASURES
    )
    length_stats = shapes.compare_length_by_sentiment(length_stats)
    game_reviews = reviews.filter(
        _is_selected_game(select_views(views, "games"), dip_app_id)
    )
    figures = {
        "playtime": to_rate_series(corpus.rate_by_playtime(cohorts), "lo_minutes"),
        "after": unpivot_summary(
            shapes.compare_playtime_after_by_sentiment(playtime_counts)
        ),
        "length": unpivot_summary(
            length_stats.selectExpr("median_pos as pos", "median_neg as neg")
        ),
        "library": to_rate_series(corpus.rate_by_library(cohorts), "lo_games"),
        "daily": to_rate_series(daily.daily_rate(game_reviews), "review_day"),
    }
    return union_all(
        series.select(lit(figure).alias("figure"), "label", "value")
        for figure, series in figures.items()
    )


def build_report(reviews: DataFrame, dip_app_id: int | None = None) -> Study:
    """Build the headline metrics and figure series for the written report."""
    return Study(
        report_facts(reviews),
        {"figure_series": compute_figure_series(reviews, dip_app_id)},
    )
