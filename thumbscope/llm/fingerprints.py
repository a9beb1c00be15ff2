"""Subtractable document fingerprints for paragraph-level diffs between versions.

A fingerprint is a fixed-size invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011)
of a text's paragraphs. Each paragraph's 64-bit digest is inserted into three cells, each of which
stores a count, the XOR of its digests and the XOR of their checksums. Subtracting two tables
cancels all common paragraphs (Eppstein et al., "What's the Difference?", 2011). The difference is
decoded by *peeling*: a digest is recovered from a pure cell (one holding a single digest) and
removed from its other cells, which exposes more pure cells, until the table is empty.

Peeling fails if the difference is too large. It is then retried on a table four times as large,
with the digests partitioned into four blocks by their leading bits. Only failed blocks are split
again, so a text of ``n`` paragraphs costs ``O(n log n)`` and decoding always succeeds eventually.

A paragraph is a non-blank line with surrounding spaces trimmed. A text is treated as a set of
paragraphs, so reordering or repeating them has no effect. Sketching and peeling are row-level
expressions, and no Python runs on the workers. Versions in separate DataFrames are compared by
fingerprint, and digests are shuffled only for the documents that need a retry.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_prepend,
    array_remove,
    call_function,
    coalesce,
    col,
    concat,
    conv,
    expr,
    flatten,
    isnotnull,
    isnull,
    lit,
    lpad,
    replace,
    sequence,
    shiftrightunsigned,
    split,
    struct,
    substring,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from thumbscope.operators.joins import prefilter_by_keys
from thumbscope.runtime import materialize

N_HASHES = 3
CELL_INDEX_BITS = 3
N_CELLS = N_HASHES << CELL_INDEX_BITS
GROWTH_BITS = 2

# Cell fields and their widths, in hex digits, in a serialized fingerprint.
_FIELD_DIGITS = {"count": 8, "digest": 16, "checksum": 8}
_CELL_DIGITS = sum(_FIELD_DIGITS.values())


def _evaluate_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, without copying it, however often ``func`` references it."""
    return aggregate(array(), value, lambda acc, _: acc, func)


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _empty_digests() -> Column:
    return expr("cast(array() as array<bigint>)")


def split_paragraphs(text: Column | str) -> Column:
    """Return the paragraphs of a text in order, or an empty array if the text is null."""
    lines = split(replace(coalesce(text, lit("")), lit("\r"), lit("\n")), "\n")
    return array_remove(transform(lines, lambda line: trim(line)), "")


def paragraph_digests(text: Column | str) -> Column:
    """Return the distinct digests of the paragraphs from :func:`split_paragraphs`."""
    return array_distinct(
        transform(split_paragraphs(text), lambda paragraph: xxhash64(paragraph))
    )


def paragraphs_matching_digests(digests: Column | str, text: Column | str) -> Column:
    """Return the paragraphs of ``text`` whose digest is in ``digests``, e.g. a diff's ``added``."""

    def filter_paragraphs(targets: Column) -> Column:
        return F.filter(
            split_paragraphs(text), lambda p: array_contains(targets, xxhash64(p))
        )

    return _evaluate_once(digests, filter_paragraphs)


def _empty_table() -> Column:
    """Return an empty IBLT. A digest maps to every cell where ``digest & mask == pattern``."""
    size = 1 << CELL_INDEX_BITS
    zeros = ", ".join(f"0L as {name}" for name in _FIELD_DIGITS)
    cells = (
        f"struct({size - 1 << shift}L as mask, {index << shift}L as pattern, {zeros})"
        for shift in range(0, N_HASHES * CELL_INDEX_BITS, CELL_INDEX_BITS)
        for index in range(size)
    )
    return expr(f"array({', '.join(cells)})")


def _checksum(digest: Column) -> Column:
    return shiftrightunsigned(xxhash64(digest), 32)


def _update_cell(
    cell: Column, count: Column | int, digest: Column, checksum: Column
) -> Column:
    return _named_struct(
        mask=cell["mask"],
        pattern=cell["pattern"],
        count=cell["count"] + count,
        digest=cell["digest"].bitwiseXOR(digest),
        checksum=cell["checksum"].bitwiseXOR(checksum),
    )


def _update_table(
    table: Column, inserts: Column, deletes: Column | None = None
) -> Column:
    """Insert digests into an IBLT and optionally delete others."""

    def apply_digests(
        cell: Column, initial: Column, digests: Column, sign: int
    ) -> Column:
        matching = F.filter(
            digests, lambda digest: digest.bitwiseAND(cell["mask"]) == cell["pattern"]
        )
        return aggregate(
            matching, initial, lambda acc, x: _update_cell(acc, sign, x, _checksum(x))
        )

    def apply_changes(cell: Column) -> Column:
        inserted = apply_digests(cell, cell, inserts, 1)
        return (
            inserted if deletes is None else apply_digests(cell, inserted, deletes, -1)
        )

    return transform(table, apply_changes)


def _subtract_tables(old: Column, new: Column) -> Column:
    def subtract_cells(cell: Column, other: Column) -> Column:
        return _update_cell(cell, -other["count"], other["digest"], other["checksum"])

    return zip_with(old, new, subtract_cells)


def _serialize_table(table: Column) -> Column:
    def serialize_cell(cell: Column) -> Column:
        return concat(
            *(
                lpad(F.hex(cell[name]), width, "0")
                for name, width in _FIELD_DIGITS.items()
            )
        )

    return array_join(transform(table, serialize_cell), "")


def _deserialize_table(written: Column) -> Column:
    def parse_cell(cell: Column, index: Column) -> Column:
        fields, start = [], index * _CELL_DIGITS + 1
        for width in _FIELD_DIGITS.values():
            fields.append(
                conv(substring(written, start, width), 16, -10).cast("bigint")
            )
            start += width
        return _update_cell(cell, *fields)

    return when(written.isNotNull(), transform(_empty_table(), parse_cell))


def _peel(difference: Column) -> Column:
    """Decode an IBLT difference into ``removed`` and ``added`` digests, or null on failure."""

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (
            cell["checksum"] == _checksum(cell["digest"])
        )

    def build_state(table: Column, decoded: Column) -> Column:
        nonempty = F.filter(
            table, lambda cell: (cell["digest"] != 0) | (cell["count"] != 0)
        )
        return _evaluate_once(
            nonempty,
            lambda x: _named_struct(left=x, pure=F.filter(x, is_pure), found=decoded),
        )

    def peel_pure_cells(state: Column, _: Column) -> Column:
        def get_digests(sign: int) -> Column:
            cells = F.filter(state["pure"], lambda cell: cell["count"] == sign)
            return array_distinct(cells["digest"])

        def remove_peeled(peeled: Column) -> Column:
            remaining = _update_table(state["left"], peeled["added"], peeled["removed"])
            return build_state(
                remaining, _merge_differences(array(state["found"], peeled))
            )

        next_state = _evaluate_once(
            _named_struct(removed=get_digests(1), added=get_digests(-1)), remove_peeled
        )
        return when(F.size(state["pure"]) == 0, state).otherwise(next_state)

    # Each iteration permanently empties a cell, so N_CELLS iterations are always enough.
    return aggregate(
        sequence(lit(1), lit(N_CELLS)),
        build_state(
            difference, _named_struct(removed=_empty_digests(), added=_empty_digests())
        ),
        peel_pure_cells,
        lambda state: when(F.size(state["left"]) == 0, state["found"]),
    )


def _merge_differences(diffs: Column) -> Column:
    return _named_struct(
        **{side: flatten(diffs[side]) for side in ("removed", "added")}
    )


def _peel_with_retries(old: Column, new: Column) -> Column:
    """Return the difference between two digest sets as ``found``, with the ``retries`` count."""

    def retry(state: Column, depth: Column) -> Column:
        def get_sub_block(block: Column, bucket: Column) -> Column:
            def in_bucket(digest: Column) -> Column:
                prefix = call_function("shiftright", digest, 64 - GROWTH_BITS * depth)
                return prefix.bitwiseAND((1 << GROWTH_BITS) - 1) == bucket

            return _named_struct(
                old=F.filter(block["old"], in_bucket),
                new=F.filter(block["new"], in_bucket),
            )

        def try_decode(block: Column) -> Column:
            decoded = _peel(_update_table(_empty_table(), block["old"], block["new"]))
            return _named_struct(block=block, found=decoded)

        def split_and_decode(block: Column) -> Column:
            buckets = sequence(lit(0), lit((1 << GROWTH_BITS) - 1))
            return transform(
                buckets,
                lambda bucket: _evaluate_once(get_sub_block(block, bucket), try_decode),
            )

        def merge_attempts(attempts: Column) -> Column:
            failed_blocks = F.filter(
                attempts, lambda attempt: attempt["found"].isNull()
            )["block"]
            diffs = array_prepend(array_compact(attempts["found"]), state["found"])
            return _named_struct(
                found=_merge_differences(diffs), retries=depth, stuck=failed_blocks
            )

        attempts = flatten(transform(state["stuck"], split_and_decode))
        return when(F.size(state["stuck"]) == 0, state).otherwise(
            _evaluate_once(attempts, merge_attempts)
        )

    empty_diff = _named_struct(removed=_empty_digests(), added=_empty_digests())
    # Once all 64 bits are used, a block holds at most one digest, so decoding cannot fail.
    return aggregate(
        sequence(lit(1), lit(64 // GROWTH_BITS)),
        _named_struct(
            found=empty_diff,
            retries=lit(0),
            stuck=array(_named_struct(old=old, new=new)),
        ),
        retry,
    )


def _build_diff(old_table: Column, decoded: Column, retries: Column) -> Column:
    # Each digest maps to exactly one of the first hash's cells, so their counts sum to the total.
    counts = F.slice(old_table["count"], 1, 1 << CELL_INDEX_BITS)
    n_old = aggregate(counts, lit(0).cast("bigint"), lambda total, count: total + count)
    removed = decoded["removed"]
    added = decoded["added"]
    jaccard = coalesce(
        try_divide(n_old - F.size(removed), n_old + F.size(added)), lit(1.0)
    )
    return _named_struct(
        removed=removed, added=added, likeness=jaccard, retries=retries
    )


def _try_diff(old_table: Column, new_table: Column) -> Column:
    return _evaluate_once(
        _peel(_subtract_tables(old_table, new_table)),
        lambda decoded: when(
            decoded.isNotNull(), _build_diff(old_table, decoded, lit(0))
        ),
    )


def _encode_version(text: Column | str) -> Column:
    return _evaluate_once(
        paragraph_digests(text),
        lambda digests: _named_struct(
            table=_update_table(_empty_table(), digests), digests=digests
        ),
    )


def _reconcile(old: Column, new: Column) -> Column:
    fallback = _evaluate_once(
        _peel_with_retries(old["digests"], new["digests"]),
        lambda result: _build_diff(old["table"], result["found"], result["retries"]),
    )
    return coalesce(_try_diff(old["table"], new["table"]), fallback)


def fingerprint(text: Column | str) -> Column:
    """Return the full text's fingerprint as 768 hex digits, all zeros for null or blank text."""
    return _serialize_table(_encode_version(text)["table"])


def subtract_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Compute the same diff as :func:`compare_versions` from two stored fingerprints alone.

    Decodes up to about a dozen differing paragraphs, regardless of text length. Returns null if
    decoding fails or either fingerprint is null.
    """
    tables = _named_struct(
        old=_evaluate_once(old, _deserialize_table),
        new=_evaluate_once(new, _deserialize_table),
    )
    return _evaluate_once(tables, lambda pair: _try_diff(pair["old"], pair["new"]))


def compare_versions(docs: DataFrame, *version_cols: str) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and diff it against each of ``version_cols``.

    For each version column ``v``, adds ``v_fingerprint`` and the struct ``v_change``. The struct
    holds the ``removed`` and ``added`` paragraph digests, the number of ``retries`` with larger
    tables, and ``likeness``, the Jaccard similarity of the two paragraph sets.

    Texts are never truncated. A null or blank text has no paragraphs, and two such texts have
    similarity 1. Rows are processed independently, so duplicates and null ids pass through.
    Existing columns with the output names are overwritten, and empty input returns no rows.
    """
    text_cols = {"fingerprint": "text"} | {
        f"{name}_fingerprint": name for name in version_cols
    }
    encoded = docs.withColumns(
        {column: _encode_version(text) for column, text in text_cols.items()}
    )
    changes = {
        f"{name}_change": _reconcile(col("fingerprint"), col(f"{name}_fingerprint"))
        for name in version_cols
    }
    fingerprints = {
        column: _serialize_table(col(column)["table"]) for column in text_cols
    }
    return encoded.withColumns(changes).withColumns(fingerprints)


def compare_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff the ``text`` of each ``doc_id`` between two snapshots without shuffling the text.

    ``status`` is ``created``, ``deleted``, ``changed`` or ``unchanged``; ``removed``, ``added``,
    ``likeness`` and ``retries`` are as in :func:`compare_versions`. Each snapshot is scanned once,
    then again for the documents whose fingerprint difference is too large to decode.

    Texts are never truncated. A missing, null or blank text has no paragraphs. Rows are
    deduplicated by id, keeping the smallest fingerprint, and rows with a null id are dropped.
    Other columns are ignored, and two empty snapshots return no rows.
    """

    def fingerprint_docs(docs: DataFrame, side: str) -> DataFrame:
        fingerprints = docs.dropna(subset="doc_id").select(
            "doc_id", fingerprint("text").alias(side)
        )
        return fingerprints.groupBy("doc_id").agg(F.min(side).alias(side))

    before, after = (
        coalesce(side, lit("0" * N_CELLS * _CELL_DIGITS)) for side in ("old", "new")
    )
    status = (
        when(isnull("old"), "created")
        .when(isnull("new"), "deleted")
        .when(before == after, "unchanged")
        .otherwise("changed")
    )
    paired = fingerprint_docs(old, "old").join(
        fingerprint_docs(new, "new"), "doc_id", "full"
    )
    first_pass = materialize(
        paired.withColumns(
            {"status": status, "change": subtract_fingerprints(before, after)}
        )
    )
    failed = first_pass.filter(isnull("change"))

    def join_version(df: DataFrame, docs: DataFrame, side: str) -> DataFrame:
        texts = prefilter_by_keys(docs.select("doc_id", "text"), failed, "doc_id")
        versions = texts.select("doc_id", _encode_version("text").alias("version"))
        keyed = versions.withColumn(side, _serialize_table(col("version.table")))
        joined = df.join(
            keyed.dropDuplicates(["doc_id", side]), ["doc_id", side], "left"
        )
        return joined.withColumn(
            side, coalesce("version", _encode_version(lit("")))
        ).drop("version")

    retry_input = join_version(join_version(failed, old, "old"), new, "new")
    retried = retry_input.withColumn("change", _reconcile(col("old"), col("new")))
    columns = "doc_id", "status", "change.*"
    return (
        first_pass.filter(isnotnull("change"))
        .select(*columns)
        .union(retried.select(*columns))
    )
