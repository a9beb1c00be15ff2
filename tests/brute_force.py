"""Brute-force reference implementations for testing jobs that cannot be expressed in SQL."""

from __future__ import annotations

import json
import unicodedata
from itertools import groupby

import numpy as np

from tests.support import Rows


def json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def normalize(title: str | None) -> str:
    cleaned = (title or "").casefold().translate(dict.fromkeys(map(ord, "™®©℠")))
    base_chars = [
        c
        for c in unicodedata.normalize("NFKD", cleaned)
        if unicodedata.combining(c) == 0
    ]
    runs = groupby(base_chars, key=lambda c: "0" <= c <= "9" or "a" <= c <= "z")
    return " ".join("".join(run) for is_word, run in runs if is_word)


def count_matching_characters(a: str, b: str) -> int:
    for size in range(min(len(a), len(b)), 0, -1):
        for i in range(len(a) - size + 1):
            j = b.find(a[i : i + size])
            if j >= 0:
                left = (a[:i], b[:j])
                right = (a[i + size :], b[j + size :])
                return (
                    size
                    + count_matching_characters(*left)
                    + count_matching_characters(*right)
                )
    return 0


def ratio(a: str, b: str) -> float:
    return 2 * count_matching_characters(a, b) / len(a + b) if a + b else 1.0


def edition(a: str, b: str) -> bool:
    return " " in a and b.startswith(a + " ")


def parse_listing(response: dict) -> dict | None:
    match (json_object(response["body"]) or {}).get(str(response["app_id"])):
        case {"success": True, "data": dict(data)}:
            return data
    return None


def listings_by_app_id(responses: Rows) -> dict[int, dict | None]:
    ordered = sorted(responses, key=lambda response: response["response_id"])
    return {
        r["app_id"]: parse_listing(r)
        for r in ordered
        if json_object(r["body"]) is not None
    }


def validate_titles(catalog: Rows, responses: Rows, threshold: float = 0.85) -> Rows:
    listings = listings_by_app_id(responses)
    results = []
    for entry in sorted(catalog, key=lambda entry: entry["entry_no"]):
        result = {key: entry[key] for key in ("entry_no", "app_id", "name")}
        result |= dict(
            guard_status="no_data", actual_name=None, guard_ratio=None, matched_by=None
        )
        if (data := listings.get(entry["app_id"])) is not None:
            a = normalize(entry["name"])
            b = normalize(data.get("name"))
            rules = dict(
                empty=not a + b, ratio=ratio(a, b) >= threshold, edition=edition(a, b)
            )
            matched_rule = next(
                (name for name, matches in rules.items() if matches), None
            )
            result |= dict(
                guard_status="ok" if matched_rule else "mismatch",
                actual_name=data.get("name") or "",
                guard_ratio=ratio(a, b),
                matched_by=matched_rule,
            )
        results.append(result)
    return results


def verified_app_ids(catalog: Rows, responses: Rows) -> set[int]:
    return {
        r["app_id"]
        for r in validate_titles(catalog, responses)
        if r["guard_status"] == "ok"
    }


def best_match(
    expected: str, titles: dict[int, str]
) -> tuple[int | None, float | None]:
    scored = (
        (ratio(expected, title), -key, title) for key, title in titles.items() if title
    )
    matches = [
        (score, key)
        for score, key, title in scored
        if score >= 0.85 or edition(expected, title)
    ]
    return (-max(matches)[1], max(matches)[0]) if matches else (None, None)


def paginate(pages: Rows, app_id: int, cursor: str = "*", page_size: int = 80) -> Rows:
    """Return the visited pages, each with its parsed ``body``, ``reviews`` and ``end_reason``."""
    pages_by_cursor = {}
    for page in sorted(pages, key=lambda page: -page["page_id"]):
        if page["app_id"] == app_id and (body := json_object(page["body"])) is not None:
            pages_by_cursor[page["request_cursor"]] = page | {"body": body}
    unvisited, visited = dict(pages_by_cursor), []
    while cursor in unvisited and not (visited and visited[-1]["end_reason"]):
        page = unvisited.pop(cursor)
        reviews = page["body"].get("reviews") or []
        cursor = page["body"].get("cursor")
        stop_conditions = {
            "empty": not reviews,
            "short": len(reviews) < page_size,
            "no_cursor": not cursor,
            "missing": cursor not in pages_by_cursor,
            "loop": cursor not in unvisited,
        }
        reason = next(
            (name for name, applies in stop_conditions.items() if applies), None
        )
        visited.append(page | {"reviews": reviews, "end_reason": reason})
    return visited


def in_scope(review: dict, scope: dict) -> bool:
    """Return whether the review matches every field in ``scope`` by both value and type."""
    return all(
        repr(review.get(name)) == repr(expected) for name, expected in scope.items()
    )


def simulate_fetch(
    catalog: Rows,
    manifest: Rows,
    responses: Rows,
    pages: Rows,
    cap: int,
    threshold=0.85,
    **scope,
):
    """Return the final manifest, plus the fetched reviews and written documents by app id."""
    records = {record["app_id"]: dict(record) for record in manifest}
    validations = validate_titles(catalog, responses, threshold)
    reviews_by_app = {}
    documents = {}
    for app_id in {entry["app_id"] for entry in catalog}:
        is_new_fetch = records.get(app_id, {}).get("status") not in (
            "done",
            "in_progress",
        )
        if is_new_fetch:
            app_validations = [v for v in validations if v["app_id"] == app_id]
            passed = [v for v in app_validations if v["guard_status"] == "ok"]
            records[app_id] = (passed[0] if passed else app_validations[-1]) | dict(
                status="in_progress" if passed else "skipped",
                last_cursor="*" if passed else None,
                reviews_written=0,
            )
        record = records[app_id]
        visited = paginate(pages, app_id, record["last_cursor"] or "*")
        if record["status"] != "in_progress" or not visited:
            continue
        received = [(review, page) for page in visited for review in page["reviews"]]
        selected = [pair for pair in received if in_scope(pair[0], scope)][:cap]
        consumed = selected if len(selected) == cap else received
        reviews_by_app[app_id] = [review for review, _ in selected]
        record["reviews_written"] += len(selected)
        record["last_cursor"] = (consumed[-1][1] if consumed else visited[0])[
            "body"
        ].get("cursor")
        if len(selected) == cap or visited[-1]["end_reason"] != "missing":
            record["status"] = "done"
        if is_new_fetch and isinstance(
            summary := visited[0]["body"].get("query_summary"), dict
        ):
            data = listings_by_app_id(responses)[app_id]
            documents[app_id] = dict(
                app_id=app_id, appdetails=data, query_summary=summary
            )
    columns = "app_id name status last_cursor reviews_written guard_status guard_ratio actual_name"
    return (
        [{c: r[c] for c in columns.split()} for r in records.values()],
        reviews_by_app,
        documents,
    )


def fit_logistic_regression(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimize log loss plus half the squared L2 norm; the first column is not penalized."""
    ridge = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    weights = np.zeros(design.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (p - labels) + ridge @ weights
        if np.abs(gradient).max() < 1e-9:
            return weights
        weights -= 0.5 * np.linalg.solve(
            (design.T * (p * (1 - p))) @ design + ridge, gradient
        )
    raise AssertionError("the dense fit did not converge")


class DenseModel:
    """Fixed-effects logistic regression with explicit one-hot indicator columns."""

    def __init__(
        self, train_rows: Rows, features: list[str], fixed_effects: bool = True
    ):
        values = np.array(
            [[row[name] for name in features] for row in train_rows], dtype=float
        )
        self._features = features
        self._mean = values.mean(axis=0)
        self._deviation = np.where(np.ptp(values, axis=0) == 0, 1.0, values.std(axis=0))
        self.games = (
            sorted({row["app_id"] for row in train_rows}) if fixed_effects else []
        )
        labels = np.array([row["label"] for row in train_rows])
        self._weights = fit_logistic_regression(self._design(train_rows), labels)
        self.odds = dict(zip(features, np.exp(self._weights[1:]).tolist()))

    def _design(self, rows: Rows) -> np.ndarray:
        values = np.array(
            [[row[name] for name in self._features] for row in rows], dtype=float
        )
        indicators = np.array(
            [[row["app_id"] == game for game in self.games] for row in rows]
        )
        return np.hstack(
            [
                np.ones((len(rows), 1)),
                (values - self._mean) / self._deviation,
                indicators,
            ]
        )

    def probabilities(self, rows: Rows) -> list[float]:
        return (1 / (1 + np.exp(-self._design(rows) @ self._weights))).tolist()


def probability_of_superiority(first: list[float], second: list[float]) -> float:
    """Return the fraction of pairs where the first sample's value is larger; ties count as 0.5."""
    return float((np.sign(np.subtract.outer(first, second)).mean() + 1) / 2)


def fit_level_effects(cells: list[tuple]) -> dict:
    """Fit (group, level, n, total) cells by dense least squares; centre per connected component."""
    groups = sorted({c[0] for c in cells})
    levels = sorted({c[1] for c in cells})
    design = np.array(
        [[c[1] == x for x in levels] + [c[0] == g for g in groups] for c in cells]
    )
    n, total = np.array([c[2:] for c in cells], dtype=float).T
    solution = np.linalg.lstsq(
        design * np.sqrt(n)[:, None], total / np.sqrt(n), rcond=None
    )[0]
    raw_effects = dict(zip(levels, solution))
    effects = {}
    for level in levels:
        component_levels = {level}
        for _ in levels:
            component_groups = {c[0] for c in cells if c[1] in component_levels}
            component_levels = {c[1] for c in cells if c[0] in component_groups}
        component_cells = [c for c in cells if c[1] in component_levels]
        effects[level] = raw_effects[level] - np.average(
            [raw_effects[c[1]] for c in component_cells],
            weights=[c[2] for c in component_cells],
        )
    return effects
