"""Column names and types of every table that the library reads or publishes."""

from __future__ import annotations

from collections.abc import Mapping

# Review columns that are nested under the author field in raw records.
AUTHOR_COLUMNS = {
    "steamid": "string",
    "num_games_owned": "bigint",
    "num_reviews": "bigint",
    "playtime_forever": "bigint",
    "playtime_last_two_weeks": "bigint",
    "playtime_at_review": "bigint",
    "last_played": "timestamp",
}

REVIEWS = {
    "recommendationid": "string",
    "app_id": "bigint",
    "language": "string",
    "review": "string",
    "timestamp_created": "timestamp",
    "timestamp_updated": "timestamp",
    "voted_up": "boolean",
    "votes_up": "bigint",
    "votes_funny": "bigint",
    "weighted_vote_score": "double",
    "comment_count": "bigint",
    "steam_purchase": "boolean",
    "received_for_free": "boolean",
    "refunded": "boolean",
    "written_during_early_access": "boolean",
    "primarily_steam_deck": "boolean",
    **AUTHOR_COLUMNS,
}

GAMES = {
    "app_id": "bigint",
    "name": "string",
    "type": "string",
    "is_free": "boolean",
    "required_age": "bigint",
    "price_final_usd": "double",
    "price_initial_usd": "double",
    "discount_percent": "bigint",
    "genres": "array<string>",
    "coming_soon": "boolean",
    "metacritic_score": "bigint",
    "recommendations_total": "bigint",
    "platform_windows": "boolean",
    "platform_mac": "boolean",
    "platform_linux": "boolean",
    "total_positive": "bigint",
    "total_negative": "bigint",
    "total_reviews": "bigint",
    "review_score": "bigint",
    "review_score_desc": "string",
    "release_date": "date",
}

CATALOG_ENTRY = {
    "app_id": "bigint",
    "name": "string",
    "genre": "string",
    "price_tier": "string",
    "price_usd": "double",
    "tags": "array<string>",
    "include_reason": "string",
    "data_warning": "string",
}

MANIFEST = {
    "app_id": "bigint",
    "name": "string",
    "status": "string",
    "last_cursor": "string",
    "reviews_written": "bigint",
    "guard_status": "string",
    "guard_ratio": "double",
    "actual_name": "string",
    "started_at": "string",
    "updated_at": "string",
    "error": "string",
}

TABLES = {
    "game_catalog": {"entry_no": "bigint", **CATALOG_ENTRY},
    "fetch_manifest": MANIFEST,
    "detail_responses": {
        "response_id": "bigint",
        "app_id": "bigint",
        "landed_at": "timestamp",
        "body": "string",
    },
    "review_pages": {
        "page_id": "bigint",
        "app_id": "bigint",
        "run_id": "bigint",
        "page_no": "int",
        "request_cursor": "string",
        "landed_at": "timestamp",
        "body": "string",
    },
    "review_lines": {"line_id": "bigint", "file_name": "string", "line": "string"},
    "metadata_docs": {"file_name": "string", "body": "string"},
    "reviews": REVIEWS,
    "games": GAMES,
    "staged_reviews": {"delivery_id": "bigint", "landed_at": "timestamp", **REVIEWS},
    "staged_games": {"snapshot_id": "bigint", **GAMES},
    "review_history": {
        "review_id": "bigint",
        "app_id": "bigint",
        "timestamp_created": "timestamp",
        "voted_up": "boolean",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
