"""Corpus pipeline that filters, deduplicates, mixes and tokenizes raw documents for training.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last return the ``documents`` columns and drop any extra columns.

* Texts are never truncated, and empty input produces empty output.
* Null and empty texts carry no signal: they get the same weight as the raw corpus, never match as
  duplicates, contribute no words to mixing and produce no tokens.
* A null ``source`` is treated as a separate source and sorts last. ``lang`` is passed through, as
  is ``n_chars`` unless a passage is removed. A row with a null id is never treated as a duplicate.
* Exact duplicate rows are removed in the near-duplicate stage, with ties broken by smallest id.
  After mixing, upsampled documents intentionally appear as duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from thumbscope.llm.minhash import drop_near_duplicates
from thumbscope.llm.passages import remove_repeated_passages
from thumbscope.llm.quality import resample_by_quality
from thumbscope.llm.queries import plan_source_mix, read_table, tokenize
from thumbscope.runtime import new_run_folder, staging

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, targeting those labelled as high quality."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return resample_by_quality(docs, read_table(spark, sf_dir, "labels")).keep(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of long passages and drop documents that lose all their words."""
    deduped_df = remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS))
    is_unchanged = col("n_removed_words") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered_df = deduped_df.filter(
        is_unchanged | (col("n_removed_words") < col("n_words"))
    )
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix, returning zero to three copies of each."""
    _, mix = plan_source_mix(docs)
    return mix.apply(docs.select(*DOCUMENT_COLUMNS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, token count and a digest of the decoded text."""
    return tokenize(docs.select("doc_id", "text", "lang", "source")).drop("text")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_passages),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet.

    Tokens are written to ``output``, which must not already exist and defaults to a new directory
    in shared storage. Intermediate tables are deleted.
    """
    output = output or new_run_folder(spark, "corpus")
    *preprocessing_stages, (_, encode) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with staging(spark, "corpus-stages") as stage:
        for _, transform in preprocessing_stages:
            docs = stage(transform(spark, docs, sf_dir))
        tokens_df = encode(spark, docs, sf_dir)
        tokens_df.write.parquet(output)
    return spark.read.schema(tokens_df.schema).parquet(output)
