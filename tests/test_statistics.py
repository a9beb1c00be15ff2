"""Test quantiles, histograms, ranks and within-group gaps against NumPy and pairwise counts."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.brute_force import probability_of_superiority
from tests.support import collect_by_key, create_df, collect_dicts, collect_tuples
from thumbscope.operators import distributions as d
from thumbscope.operators import ranks, within_group

RNG = np.random.default_rng(7)
SAMPLES = {
    "single": [5],
    "two far apart": [-(10**12), 10**15],
    "tied": [3] * 50,
    "heavy tail": (RNG.pareto(0.4, 900) * 50).astype(int).tolist() + [0] * 450,
    "signed": RNG.integers(-50_000, 50_000, 1000).tolist(),
}


def create_samples_df(spark, samples, sql_type="bigint"):
    rows = [(name, x) for name, values in samples.items() for x in values]
    return create_df(spark, rows, f"name string, x {sql_type}")


def mid_ranks(values):
    return [probability_of_superiority([x], values) * len(values) + 0.5 for x in values]


@pytest.mark.parametrize("sql_type, unit", [("bigint", 1), ("double", 1e-4)])
def test_quantiles_are_exact(spark, sql_type, unit):
    samples = {name: [x * unit for x in values] for name, values in SAMPLES.items()}
    with_nulls = {None: [1], "tied": [*samples["tied"], None]}
    fractions = {f"q{tenths}": Fraction(tenths, 10) for tenths in (0, 5, 9, 10)}
    counts = d.count_values(
        create_samples_df(spark, samples | with_nulls, sql_type), ["name"], col("x")
    )
    result = collect_by_key(d.quantiles(counts, ["name"], fractions), "name")
    assert set(result) == set(samples)
    for name, values in samples.items():
        expected = np.quantile(values, [float(q) for q in fractions.values()])
        assert [result[name][q] for q in fractions] == pytest.approx(expected, rel=1e-9)
        assert result[name]["n"] == len(values)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.floats(-1e300, 1e300), min_size=1), min_size=20, max_size=40)
)
def test_median_bounds_match_middle_values_for_arbitrary_doubles(spark, samples):
    df = create_samples_df(
        spark,
        {str(n): [*values, math.nan] for n, values in enumerate(samples)},
        "double",
    )
    result = collect_by_key(
        d.quantiles(d.count_values(df, ["name"], col("x")), ["name"]), "name"
    )
    for n, values in enumerate(map(sorted, samples)):
        middle = values[(len(values) - 1) // 2], values[len(values) // 2]
        assert (
            result[str(n)]["median_below"],
            result[str(n)]["median_above"],
        ) == middle


def test_median_is_null_for_empty_input(spark):
    counts = d.count_values(create_samples_df(spark, {}), [], col("x"))
    assert collect_tuples(d.quantiles(counts, []), "n", "median") == [(0, None)]


def test_histograms_match_numpy_at_bin_edges(spark):
    values = [*range(-5, 86), 80, 80, 1000, 3162, 3163]
    counts = d.count_values(create_samples_df(spark, {"a": values}), ["name"], col("x"))
    cases = [
        (d.linear_histogram(counts, ["name"], 0, 80, 16), np.linspace(0, 80, 17)),
        (d.log_histogram(counts, ["name"], 3.5, 44), np.logspace(0, 3.5, 45)),
    ]
    for result, edges in cases:
        _, n, density = zip(*collect_tuples(result, "bin_no", "n", "density"))
        assert list(n) == np.histogram(values, edges)[0].tolist()
        assert density == pytest.approx(np.histogram(values, edges, density=True)[0])


def test_mid_ranks_average_ties_and_skip_nulls(spark, either_join):
    ranked = ranks.with_mid_ranks(
        create_samples_df(spark, SAMPLES | {"none": [None]}), {"r": "x"}, ["name"]
    )
    expected = [
        (name, *pair) for name, xs in SAMPLES.items() for pair in zip(xs, mid_ranks(xs))
    ]
    expected = sorted([*expected, ("none", None, None)])
    assert [row[2] for row in collect_tuples(ranked)] == pytest.approx(
        [row[2] for row in expected]
    )


def test_mann_whitney_matches_pairwise_counts_and_handles_tiny_p_values(spark):
    cases = {
        "close": (SAMPLES["signed"][:300], SAMPLES["signed"][300:]),
        "far": (SAMPLES["heavy tail"], [-3, 0, 1] * 200),
        "beyond doubles": ([2] * 2000, [1] * 2000),
        "tied": ([4] * 3, [4] * 2),
        "one-sided": ([1, 2], []),
    }
    rows = [
        (name, x, side)
        for name, samples in cases.items()
        for side, values in zip((True, False, None), (*samples, [9]))
        for x in values
    ]
    df = create_df(spark, rows, "name string, x bigint, side boolean")
    counts = ranks.two_sample_counts(df, ["name"], col("x"), col("side"))
    result = collect_by_key(ranks.mann_whitney(counts, ["name"]), "name")
    for name in ("close", "far"):
        first, second = cases[name]
        n_pairs = len(first) * len(second)
        n = len(first + second)
        u = probability_of_superiority(first, second) * n_pairs
        z = (u - n_pairs / 2 - 0.5) / math.sqrt(
            n_pairs * np.var(mid_ranks(first + second)) / (n - 1)
        )
        expected = [u, z, math.erfc(z / math.sqrt(2)) / 2]
        assert [result[name][c] for c in ("u", "z", "p_value")] == pytest.approx(
            expected, abs=0, rel=1e-8
        )
    assert 0 < result["far"]["p_value"] < 1e-50
    assert result["beyond doubles"]["p_value"] == 0
    assert [result["tied"][c] for c in ("effect_size", "z", "p_value")] == [
        0.5,
        None,
        None,
    ]
    assert [result["one-sided"][c] for c in ("n_first", "n_second", "u", "z")] == [
        2,
        0,
        None,
        None,
    ]


def test_spearman_ranks_complete_pairs_only(spark):
    x = RNG.integers(0, 8, 60).tolist()
    y = RNG.normal(size=60).tolist()
    rows = [("mixed", *pair) for pair in zip(x, y)] + [
        ("mixed", None, 9.0),
        ("mixed", 3, math.nan),
    ]
    rows += [("constant", 1, 1.0), ("constant", 1, 2.0), ("alone", 1, 1.0)]
    result = ranks.spearman(
        create_df(spark, rows, "name string, x int, y double"), "x", "y", ["name"]
    )
    rho = pytest.approx(np.corrcoef(mid_ranks(x), mid_ranks(y))[0, 1])
    assert collect_tuples(result) == [
        ("alone", 1, None),
        ("constant", 2, None),
        ("mixed", 60, rho),
    ]


def create_votes_df(spark, **games):
    """Create a DataFrame from each game's (up, down, null) vote counts per side (true, false)."""
    rows = [
        (game, side, vote)
        for game, counts_by_side in games.items()
        for side, counts in zip((True, False, None), (*counts_by_side, (40, 0, 0)))
        for vote, count in zip((True, False, None), counts)
        for _ in range(count)
    ]
    return create_df(spark, rows, "game string, side boolean, vote boolean")


def test_mean_gaps_require_thirty_samples_per_side(spark):
    df = create_votes_df(
        spark,
        enough=[(15, 15, 0), (24, 6, 0)],
        one_short=[(29, 0, 0), (30, 0, 0)],
        short_of_votes=[(10, 10, 10), (30, 0, 0)],
        no_votes=[(0, 0, 30), (30, 0, 0)],
        equal_thirds=[(10, 20, 0), (33, 66, 0)],
    )

    def compute_gaps(side=col("side"), **options):
        result = within_group.mean_gaps(
            df, ["game"], side, col("vote"), scale=100, **options
        )
        return dict(collect_tuples(result, "game", "gap"))

    assert compute_gaps() == {"enough": 30, "equal_thirds": 0}
    assert compute_gaps(~col("side")) == {"enough": -30, "equal_thirds": 0}
    assert compute_gaps(support="rows") == {
        "enough": 30,
        "equal_thirds": 0,
        "short_of_votes": 50,
    }


def test_gaps_are_ranked_and_summarized(spark):
    gaps = create_df(
        spark, [(1, 2.0000001), (2, 2.0), (3, 0.0), (4, -1.0)], "game int, gap double"
    )
    ranked = within_group.rank_gaps(gaps, ["game"])
    assert collect_tuples(ranked, "gap_rank", "game", "holds") == [
        (1, 4, False),
        (2, 3, False),
        (3, 1, True),
        (4, 2, True),
    ]
    assert collect_tuples(within_group.summarize_gaps(gaps)) == [(4, 2, 1, 50.0, 1.0)]
    assert collect_tuples(within_group.summarize_gaps(gaps.limit(0))) == [
        (0, 0, 0, None, None)
    ]


def test_approximate_medians_are_within_rank_error(spark):
    df = spark.range(200_000).selectExpr(
        "1 as game", "id % 2 = 0 as side", "id * 7919 % 200000 x"
    )
    gaps = within_group.median_gaps(
        df, ["game"], col("side"), col("x"), rank_error=0.01
    )
    (row,) = collect_dicts(gaps)
    assert (row["n_true"], row["n_false"]) == (100_000, 100_000)
    assert [row["stat_true"], row["stat_false"]] == pytest.approx(
        [100_000] * 2, abs=2000
    )
