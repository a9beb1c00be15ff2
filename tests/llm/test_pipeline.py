"""Tests for the corpus pipeline and predefined queries. Documents built here are synthetic."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import create_documents_df, random_text, random_words
from tests.support import (
    assert_same_rows,
    collect_by_key,
    create_df,
    collect_dicts,
    read_stored_rows,
    collect_tuples,
)
from thumbscope.llm import queries


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / queries.TOKENIZER_FILE)
    )


def write(spark, output_dir: Path, **tables) -> str:
    for name, rows in tables.items():
        create_df(spark, rows, queries.TABLES[name]).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


def test_each_stage_produces_expected_output(spark, tmp_path, tokenizer):
    rng = random.Random(9)
    texts = {n: random_text(rng, 200) for n in range(150)}
    texts |= {n: " | ".join(random_words(rng, 80)) for n in range(150, 180)}
    passage, other_passage = (" ".join(texts[n].split()[:60]) for n in (0, 3))
    texts |= {200: texts[1], 201: texts[2] + " more", 202: passage, 203: None, 204: ""}
    texts[205] = f"{other_passage} own ending"
    rows = [(n, text, None, ["b", "a", None][n % 3], None) for n, text in texts.items()]
    input_dir = write(
        spark, tmp_path, labels=[(n, int(n < 150), 0) for n in range(0, 180, 2)]
    )

    docs_df = create_documents_df(
        spark, rows + rows[:1], "row", schema=queries.TABLES["documents"]
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, input_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        outputs[name] = collect_dicts(docs_df)
        assert (
            name == "tokens"
            or tuple(docs_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        )

    ids = {
        name: sorted(row["doc_id"] for row in stage_rows)
        for name, stage_rows in outputs.items()
    }
    assert ids["quality"] == [0, *range(150), *range(200, 206)]
    assert ids["near_duplicates"] == [*range(150), 202, 203, 204, 205]
    assert ids["repeated_passages"] == [*range(150), 203, 204, 205]
    (trimmed_doc,) = (
        row
        for row in outputs["repeated_passages"]
        if row["text"] != texts[row["doc_id"]]
    )
    assert (trimmed_doc["text"], trimmed_doc["n_chars"]) == ("own ending", 10)
    source_counts = Counter(
        row["source"] for row in outputs["mixing"] if row["doc_id"] < 150
    )
    assert source_counts == pytest.approx(
        {"a": 93.75, "b": 37.5, None: 18.75}, abs=0.51
    )
    expected = [
        (r["doc_id"], tokenizer.encode(r["text"] or "").ids) for r in outputs["mixing"]
    ]
    assert sorted(
        (row["doc_id"], row["token_ids"]) for row in outputs["tokens"]
    ) == sorted(expected)


def test_all_stages_handle_long_text_null_id_and_extra_columns(
    spark, tmp_path, tokenizer
):
    rng = random.Random(10)
    texts = {None: random_text(rng, 30), 1: random_text(rng, 100_000)}
    input_dir = write(spark, tmp_path, labels=[])
    rows = list(texts.items())
    for _, stage in corpus_pipeline.STAGES:
        extra_columns = "row", "size", "kept", "token_ids"
        docs_df = create_documents_df(
            spark, rows, *extra_columns, schema=queries.TABLES["documents"]
        )
        rows = collect_dicts(stage(spark, docs_df, input_dir))
    expected = {doc_id: tokenizer.encode(text).ids for doc_id, text in texts.items()}
    assert (
        len(rows) == 2 and {row["doc_id"]: row["token_ids"] for row in rows} == expected
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    tokens_df = corpus_pipeline.run(
        spark, write(spark, tmp_path, documents=[], labels=[])
    )
    assert collect_tuples(tokens_df, "doc_id", "token_ids") == []


def test_near_duplicate_query_uses_word_bigrams(spark, tmp_path):
    # Bigram Jaccard similarity is 80% for the first pair and 78% for the second; 5-grams score lower.
    texts = [
        "a b c d e f g h i j",
        "A b c d e f g h i x",
        "k l m n o p q r s",
        "k l m n o p q r x",
    ]
    input_dir = write(spark, tmp_path, documents=enumerate(texts))
    groups_df = queries.near_duplicate_documents(spark, input_dir)
    assert collect_tuples(groups_df) == [
        (0, 9, 0, True),
        (1, 9, 0, False),
        (2, 8, 2, True),
        (3, 8, 3, True),
    ]


def test_passage_query_removes_repeats_of_at_least_fifty_words(spark, tmp_path):
    texts = [" ".join(f"w{n}" for n in range(length)) for length in (60, 49, 50)]
    deduped_df = queries.repeated_passages(
        spark, write(spark, tmp_path, documents=enumerate(texts))
    )
    assert collect_tuples(deduped_df, "doc_id", "n_removed_words") == [
        (0, 0),
        (1, 0),
        (2, 50),
    ]


def test_quality_and_source_mix_queries(spark, tmp_path):
    sources = ["a", "B", "c", None]
    rows = [
        (n, "ka lo " * 13 if n % 2 else "$ | " * 13, None, sources[n % 4])
        for n in range(52)
    ]
    input_dir = write(
        spark, tmp_path, documents=rows, labels=[(n, n % 2) for n in range(20)]
    )
    sample_df = queries.quality_sample(spark, input_dir)
    assert collect_tuples(sample_df, "doc_id", "kept") == [
        (n, n % 2 == 1) for n in range(52)
    ]
    targets = dict(
        collect_tuples(queries.source_mix(spark, input_dir), "source", "target")
    )
    assert targets == pytest.approx({"B": 520, "a": 208, "c": 104, None: 520})


def test_url_and_embedding_queries(spark, tmp_path):
    sites = [
        "a.org/casino",
        "example.org/es/",
        "example.org/en/10",
        "a.com/fr/xxx",
        "a.com/de/",
    ]
    vectors = [[1.0, 0, 0], [0.951, 0.309, 0], [0.949, 0, 0.315]]
    pages = [(n, f"https://{site}") for n, site in enumerate(sites)]
    input_dir = write(spark, tmp_path, pages=pages, embeddings=enumerate(vectors))
    verdicts = [
        row[1]
        for row in collect_tuples(
            queries.url_verdicts(spark, input_dir), "page_id", "verdict"
        )
    ]
    assert verdicts == ["allow", "block", "block", "allow", "block"]
    groups = collect_tuples(queries.near_duplicate_embeddings(spark, input_dir))
    assert groups == [
        (0, 1, 0, True, 1.0, 2),
        (1, 1, 0, False, 1.0, 2),
        (2, 0, 2, True, 1.0, 2),
    ]


def test_token_digests_match_reference_tokenizer(spark, data_dir, tokenizer):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc in read_stored_rows(data_dir, "documents"):
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                sha256_hex(" ".join(map(str, ids))),
                sha256_hex(decoded),
            )
        )
    assert collect_tuples(queries.token_digests(spark, data_dir)) == sorted(expected)


def test_nearest_neighbours_match_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = (
            connection.sql(queries.NEAREST_NEIGHBOURS_SQL).to_arrow_table().to_pylist()
        )
    assert_same_rows(queries.nearest_neighbours(spark, data_dir), expected)


def test_language_detection_accuracy_on_held_out_documents(spark, data_dir):
    predictions = collect_by_key(queries.document_languages(spark, data_dir), "doc_id")
    held_out = [
        doc
        for doc in read_stored_rows(data_dir, "documents")
        if predictions[doc["doc_id"]]["held_out"]
    ]
    n_correct = sum(
        predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out
    )
    assert n_correct >= 0.98 * len(held_out) > 250


def test_toxicity_f1_score_on_held_out_documents(spark, data_dir):
    predictions = collect_by_key(queries.toxicity_scores(spark, data_dir), "doc_id")
    held_out = [
        row
        for row in read_stored_rows(data_dir, "labels")
        if predictions[row["doc_id"]]["held_out"]
    ]
    confusion = Counter(
        (row["toxic"], predictions[row["doc_id"]]["predicted"]) for row in held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.75
    )
