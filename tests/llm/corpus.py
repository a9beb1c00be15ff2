"""Helpers for generating small synthetic test corpora from random syllables."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCS_SCHEMA = "doc_id bigint, text string"
VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po an el".split(),
    "bb": "zür schw ön gel ach tz ung ber ie en".split(),
    "cc": "да ло ми не ст ов ри по ка ть".split(),
    "dd": "ka lo mi qua ix eau ri oo an ph".split(),
}


def random_words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    """Generate ``count`` random words of one to four syllables."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, count: int, language: str = "aa") -> str:
    """Generate a random text of ``count`` words."""
    return " ".join(random_words(rng, count, language))


def create_documents_df(
    spark: SparkSession, rows, *extra_columns: str, schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with each of ``extra_columns`` set to the string literal ``extra``."""
    return create_df(spark, rows, schema).withColumns(
        {name: lit("extra") for name in extra_columns}
    )


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component using label propagation."""
    roots = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in pending_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
