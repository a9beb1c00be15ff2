"""Predefined queries for the corpus operators, each taking a SparkSession and a data directory."""

from __future__ import annotations

import math
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    crc32,
    floor,
    lit,
    sha2,
    transform,
    when,
)

from thumbscope.llm import bpe
from thumbscope.llm.bpe_vocabulary import read_tokenizer_json
from thumbscope.llm.embedding_dedup import find_near_duplicate_vectors
from thumbscope.llm.language import fit_language_model
from thumbscope.llm.minhash import MinHashConfig, near_duplicate_groups
from thumbscope.llm.mixing import MixPlan, measure, plan_mix
from thumbscope.llm.passages import remove_repeated_passages
from thumbscope.llm.pivot_search import top_k_by_inner_product
from thumbscope.llm.quality import resample_by_quality
from thumbscope.llm.toxicity import fit_toxicity_model
from thumbscope.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from thumbscope.operators.ordering import number_rows
from thumbscope.runtime import materialize

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}
TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
SITE_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

NEAREST_NEIGHBOURS_SQL = """
with quantized as (
    select vec_id, list_transform(embedding, lambda x: floor(64 * x::double)) as v
    from embeddings
    where len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
select q.vec_id as query_id, c.vec_id, list_inner_product(q.v, c.v)::bigint as score,
    row_number() over (partition by q.vec_id order by score desc, c.vec_id)::int as rank
from quantized q join quantized c on q.vec_id % 20 = 0 and q.vec_id <> c.vec_id
qualify rank <= 20
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def plan_source_mix(docs: DataFrame) -> tuple[DataFrame, MixPlan]:
    """Compute document sizes and plan a mix, cycling weights 5, 2, 1 over the sorted sources."""
    doc_sizes = materialize(
        measure(docs.select("doc_id", "source", "text")).drop("text")
    )
    sources = number_rows(
        doc_sizes.select("source").distinct(), [asc_nulls_last("source")], "n"
    )
    weight = lit(list(SOURCE_WEIGHTS))[(col("n") - 1) % len(SOURCE_WEIGHTS)]
    return doc_sizes, plan_mix(doc_sizes, sources.withColumn("weight", weight))


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded_sha256``, the digest of the decoded text.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    vocabulary_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    vocabulary = read_tokenizer_json(vocabulary_dir / TOKENIZER_FILE)
    decoded = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    return decoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents against those labelled high quality and return the sampling decisions."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return resample_by_quality(docs, labels).decisions


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 80% of their word bigrams."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, MinHashConfig(shingle_words=2))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    tokens = tokenize(read_table(spark, data_dir, "documents"))
    joined_ids = array_join(col("token_ids").cast("array<string>"), " ")
    digest = sha2(joined_ids, 256).alias("ids_sha256")
    return tokens.select("doc_id", "n_tokens", digest, "decoded_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and return the number of words each document contributes."""
    doc_sizes, mix_plan = plan_source_mix(read_table(spark, data_dir, "documents"))
    allocated_words = (col("copies") * col("size")).alias("taken")
    return mix_plan.allocate(doc_sizes).select(
        "doc_id", "size", "source_size", "target", allocated_words, "copies", "source"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(3) == 1
    )
    predictions = fit_language_model(docs.filter(~col("held_out"))).identify(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner-product matches of every 20th embedding, quantized to 1/64 steps."""

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < math.inf, floor(64 * value))

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn("embedding", transform("embedding", quantize))
    return top_k_by_inner_product(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on the site rules and the terms in its URL."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), SITE_RULES)
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_terms",
        "soft_terms",
        "soft_weight",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence in the corpus."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the labels and score every document for toxicity."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    held_out = _assign_fold(5) == 0
    scored = fit_toxicity_model(docs, labels.filter(~held_out)).score(docs)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_edits"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
