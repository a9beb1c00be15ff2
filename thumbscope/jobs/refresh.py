"""Bringing the published tables up to date from later deliveries. All jobs are idempotent.

Published reviews are neither changed, rewritten nor shuffled: a refresh finds the new ones in the
bucketed index of ids, and only adds those. Rejected rows are appended to ``rejected_reviews`` and
``rejected_games``, with a ``reason``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from thumbscope.jobs.promote import ContractResult, Gate
from thumbscope.operators.joins import drop_existing_keys
from thumbscope.operators.selection import first_per_key, last_per_key
from thumbscope.plans.contract import RowValidator
from thumbscope.runtime import materialize
from thumbscope.schemas import GAMES, REVIEWS
from thumbscope.sources.layout import KeyIndex
from thumbscope.sources.store import TableStore
from thumbscope.sources.tables import (
    REVIEW_KEY,
    Processed,
    append_reviews,
    read_processed,
    read_review_id_index,
)


class ReviewChanges(NamedTuple):
    """The first copy of each ``new`` review that is acceptable, and the ``rejected`` rows."""

    new: DataFrame
    rejected: DataFrame


class GameChanges(NamedTuple):
    """The whole ``refreshed`` table, the touched games' ``outcomes`` and ``rejected`` rows."""

    refreshed: DataFrame
    outcomes: DataFrame
    rejected: DataFrame


def compute_review_changes(
    deliveries: DataFrame, games: DataFrame, published: KeyIndex
) -> ReviewChanges:
    """Sort deliveries, which are read once, against the games and the ``published`` review ids."""
    checked = materialize(RowValidator(games).flag(deliveries))
    admitted = checked.filter("reason is null").select("delivery_id", *REVIEWS)
    firsts = first_per_key(admitted, [REVIEW_KEY], ["delivery_id"]).select(*REVIEWS)
    return ReviewChanges(
        materialize(
            drop_existing_keys(firsts, published.keys, REVIEW_KEY, published.buckets)
        ),
        checked.filter("reason is not null").select(*deliveries.columns, "reason"),
    )


def game_changes(snapshots: DataFrame, current: DataFrame) -> GameChanges:
    """Let each game's newest snapshot replace its whole row, or add it if the game is new."""
    named = snapshots.filter("app_id is not null")
    newest = materialize(
        last_per_key(named, ["app_id"], ["snapshot_id"]).select(*GAMES)
    )
    known = current.select("app_id", lit("replaced").alias("outcome"))
    return GameChanges(
        current.join(newest, "app_id", "left_anti").unionByName(newest),
        newest.select("app_id")
        .join(known, "app_id", "left")
        .fillna({"outcome": "inserted"}),
        snapshots.filter("app_id is null").withColumn("reason", lit("null_app_id")),
    )


def merge_reviews(deliveries: DataFrame, processed: TableStore) -> None:
    """Add the new reviews of known games to the published table."""
    games = processed.read("games")
    published = read_review_id_index(processed)
    changes = compute_review_changes(deliveries, games, published)
    with processed.new_run() as run:
        append_reviews(run, changes.new, published)
        run.write(append={"rejected_reviews": changes.rejected})


def upsert_games(snapshots: DataFrame, processed: TableStore) -> None:
    """Refresh the games table, and list each touched game's ``outcome`` in ``game_changes``."""
    changes = game_changes(snapshots, processed.read("games"))
    processed.write(
        replace={"games": changes.refreshed, "game_changes": changes.outcomes},
        append={"rejected_games": changes.rejected},
    )


def run_refresh(
    snapshots: DataFrame, deliveries: DataFrame, processed: TableStore, gate: Gate
) -> ContractResult:
    """Refresh the games and then the reviews, and publish both together if the gate agrees.

    Reviews are admitted against the refreshed games, so those of new games get in. The rejected
    rows go to the gate's audit store, where they stay even if the refreshed pair is refused.
    """
    current = read_processed(processed)
    published = read_review_id_index(processed)
    with processed.new_run() as run:
        games = game_changes(snapshots, current.games)
        refreshed = run.write(
            {"games": games.refreshed, "game_changes": games.outcomes}
        )["games"]
        reviews = compute_review_changes(deliveries, refreshed, published)
        added = append_reviews(run, reviews.new, published)
        rejected = {
            "rejected_games": games.rejected,
            "rejected_reviews": reviews.rejected,
        }
        gate.audit.write(append=rejected)
        ids = published.keys.union(read_review_id_index(run).keys)
        return gate.check(Processed(current.reviews.unionByName(added), refreshed), ids)
