"""URL filtering: allow or block pages using site rules and a weighted vocabulary.

The vocabulary is scored as in Penedo et al., "The RefinedWeb Dataset" (2023): a single strict term
blocks a URL, while soft terms, which also have benign uses, only block in combination. An
Aho-Corasick automaton finds all terms in one pass over the URL, regardless of vocabulary size.

The default terms are only a starting point: load a curated list with
:meth:`UrlVocabulary.from_table`. Site rules are looked up by host suffix, so a blocklist of any
size can be passed as a DataFrame.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    expr,
    left,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    size,
    split,
    struct,
    translate,
    when,
)

from thumbscope.llm.batches import Columns, add_columns
from thumbscope.operators.joins import fits_broadcast, lookup
from thumbscope.runtime import materialize

ALLOW, BLOCK = "allow", "block"
# Every task holds the whole automaton in memory, so larger vocabularies are rejected.
MAX_VOCABULARY_BYTES = 16 << 20

_CASES = string.ascii_uppercase, string.ascii_lowercase
_LOWER = str.maketrans(*_CASES)

# Terms that identify an adult, gambling, pharma spam or malware site on their own.
STRICT_TERMS = (
    "camgirls",
    "casino",
    "cialis",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "sportsbook",
    "viagra",
    "warez",
    "xxx",
)
# Weights of terms that legitimate sites also use. A total weight of 1 or more blocks the URL.
SOFT_TERMS = dict.fromkeys(
    "ads adult bet bets betting crack escort jackpot loans nude payday pills poker sex slots "
    "spam".split(),
    0.625,
) | dict.fromkeys(
    "bonus cheap click dating farm free girls hot prize track win".split(), 0.375
)


class Rule(NamedTuple):
    """A verdict for a host and all its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class RuleIndex:
    """In-memory index of site rules, keyed by host, path length and path."""

    def __init__(self, rules: Iterable[Rule]):
        self._verdicts: dict[str, dict[int, dict[str, str]]] = {}
        for verdict, host, path in rules:
            if verdict not in (ALLOW, BLOCK):
                raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {verdict}")
            by_length = self._verdicts.setdefault(host.translate(_LOWER), {})
            by_path = by_length.setdefault(len(path), {})
            by_path[path] = max(verdict, by_path.get(path, ALLOW))
        self._most_labels = max(
            (host.count(".") + 1 for host in self._verdicts), default=1
        )

    def longest(self, host: str, path: str) -> tuple[str | None, str | None]:
        """Return the verdict and name of the longest matching rule, or ``(None, None)``."""
        labels = host.split(".")[-self._most_labels :]
        matches = [(-1, None, None)]
        for suffix in (".".join(labels[start:]) for start in range(len(labels))):
            for length, by_path in self._verdicts.get(suffix, {}).items():
                if verdict := by_path.get(path[:length]):
                    matches.append(
                        (len(suffix) + length, verdict, suffix + path[:length])
                    )
        return max(matches)[1:]


@dataclass(frozen=True)
class UrlVocabulary:
    """Lowercase strict terms and weighted soft terms.

    Soft terms block a URL when the weights of its distinct matches sum to at least ``limit``.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    limit: float = 1.0

    @classmethod
    def from_table(cls, terms: DataFrame, limit: float = 1.0) -> UrlVocabulary:
        """Load each ``term`` with its maximum ``weight``; terms that reach ``limit`` are strict."""
        by_term = terms.filter("term != '' and weight > 0").groupBy(
            lower("term").alias("term")
        )
        max_weights = by_term.agg(F.max(col("weight").cast("double")))
        if (
            max_weights.agg(F.sum(octet_length("term"))).first()[0] or 0
        ) > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"the terms are longer than {MAX_VOCABULARY_BYTES} bytes together"
            )
        weights = dict(max_weights.collect())
        soft = {term: weight for term, weight in weights.items() if weight < limit}
        return cls(sorted(weights.keys() - soft.keys()), soft, limit)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for is_strict, terms in ((False, self.soft), (True, self.strict)):
            for term in terms:
                automaton.add_word(term, (term, is_strict))
        automaton.make_automaton()
        return automaton

    def hits(self, url: str) -> list[tuple[str, bool]]:
        """Return the distinct ``(term, is_strict)`` matches with no letter on either side."""
        if not len(self._automaton):
            return []
        text = f" {unquote(url).lower()} "
        return sorted(
            {
                (term, is_strict)
                for end_idx, (term, is_strict) in self._automaton.iter(text)
                if not text[end_idx - len(term)].isalpha()
                and not text[end_idx + 1].isalpha()
            }
        )

    def score(self, urls: pa.Array) -> Columns:
        """Return the matched strict terms, matched soft terms and total soft weight of each URL."""
        hits = [self.hits(url or "") for url in urls.to_pylist()]
        strict = [
            [term for term, is_strict in url_hits if is_strict] for url_hits in hits
        ]
        soft = [
            [term for term, is_strict in url_hits if not is_strict] for url_hits in hits
        ]
        weights = [sum(map(self.soft.get, terms)) for terms in soft]
        list_type = pa.list_(pa.string())
        return (
            pa.array(strict, list_type),
            pa.array(soft, list_type),
            pa.array(weights, pa.float64()),
        )


def _apply_rule_index(located: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    broadcast_index = located.sparkSession.sparkContext.broadcast(RuleIndex(rules))

    def match_rules(hosts: pa.Array, paths: pa.Array) -> Columns:
        matches = list(
            map(broadcast_index.value.longest, hosts.to_pylist(), paths.to_pylist())
        )
        return [pa.array([row[i] for row in matches], pa.string()) for i in (0, 1)]

    return add_columns(
        located, match_rules, "verdict string, rule string", "host", "path"
    )


def _apply_rule_table(located: DataFrame, rules: DataFrame) -> DataFrame:
    """Match rules with a broadcast :class:`RuleIndex` if small enough, otherwise by equi-joins."""
    rules = rules.select(
        "verdict", translate("host", *_CASES).alias("site"), "path"
    ).dropna()
    rules = rules.filter(col("verdict").isin(ALLOW, BLOCK)).withColumnRenamed(
        "path", "start"
    )
    if fits_broadcast(rules):
        return _apply_rule_index(located, rules.collect())

    max_labels = rules.agg(F.max(size(split("site", r"\.")))).first()[0] or 1
    suffixes_sql = (
        f"transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n))"
    )
    urls = materialize(located.select("host", "path").distinct())
    host_suffixes = urls.withColumn("site", explode(array_distinct(expr(suffixes_sql))))
    lengths = materialize(
        rules.select("site", F.length("start").alias("length")).distinct()
    )
    prefixes = lookup(host_suffixes, lengths, "site").withColumn(
        "start", left("path", "length")
    )
    rule = concat("site", "start")
    longest_rule = F.max(struct(F.length(rule), "verdict", rule.alias("rule"))).alias(
        "longest"
    )
    matches = (
        lookup(prefixes, rules, ["site", "start"])
        .groupBy("host", "path")
        .agg(longest_rule)
    )
    matches = materialize(
        matches.select("host", "path", "longest.verdict", "longest.rule")
    )
    pages = located.drop("verdict", "rule")
    with_rules = lookup(pages, matches, ["host", "path"], "left")
    return with_rules.select(*pages.columns, "verdict", "rule")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] | DataFrame = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the ``verdict`` and the terms in ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased, and the path continues to ``?`` or ``#``. Both are empty if the URL is null or has
    no ``://``. The longest matching rule sets the verdict, with block taking precedence on ties.
    If no rule matches, the vocabulary is applied to the whole percent-decoded URL, so a null URL
    is allowed.

    ``rules`` may be a materialized DataFrame with the columns of :class:`Rule`; rows with a null
    or an unknown verdict are ignored. Unless the rules are too large to broadcast, this is a single
    scan with no shuffle, for URLs of any length. Duplicate rows and null ids pass through. Existing
    columns with the same names are overwritten, and empty input produces empty output.
    """
    broadcast_vocabulary = pages.sparkSession.sparkContext.broadcast(vocabulary)
    scored = add_columns(
        pages,
        lambda urls: broadcast_vocabulary.value.score(urls),
        "strict_terms array<string>, soft_terms array<string>, soft_weight double",
        make_valid_utf8("url"),
    )
    url, url_pattern = coalesce("url", lit("")), "://([^/?#]*)([^?#]*)"
    host, path = (regexp_extract(url, url_pattern, group) for group in (1, 2))
    parsed = scored.withColumns({"host": translate(host, *_CASES), "path": path})

    with_rules = (
        _apply_rule_table if isinstance(rules, DataFrame) else _apply_rule_index
    )(parsed, rules)
    is_blocked = (size("strict_terms") > 0) | (col("soft_weight") >= vocabulary.limit)
    vocabulary_verdict = when(is_blocked, BLOCK).otherwise(ALLOW)
    return with_rules.withColumn("verdict", coalesce("verdict", vocabulary_verdict))
