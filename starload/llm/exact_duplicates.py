"""Exact duplicates: counting quotient filters find repeated fingerprints, the texts' bytes decide."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 15  # fingerprints, about, in a block of the filter
SIEVE_BITS = 26  # repeated fingerprints are marked in two to this power bits, 8 MB, to let other texts go early


def counted(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, each with the sum of its counts."""
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, int)
    return values[first], np.add.reduceat(counts, first) if len(first) else counts


def block_bits_for(rows: int) -> int:
    """Leading bits of a fingerprint that name its block, so that a block has about ``BLOCK_ROWS`` of them."""
    return max(1, min(31, (rows // BLOCK_ROWS).bit_length()))


def partition_filters(prints: DataFrame, block_bits: int) -> DataFrame:
    """One counting quotient filter per partition of the column ``fp``, a row for each occupied block.

    The leading bits (quotient) are stored once, as ``block``; ``remainders``
    holds the other bits in order and ``counts`` how often each occurs, so no
    fingerprint is lost or confused with another.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            new = batch.column("fp").to_numpy(zero_copy_only=False).view(np.uint64)
            values, counts = counted(np.concatenate((values, new)), np.concatenate((counts, np.ones(len(new), np.int64))))
        blocks = (values >> np.uint64(64 - block_bits)).astype(np.int32)
        remainders = values & np.uint64((1 << 64 - block_bits) - 1)
        first = np.flatnonzero(np.diff(blocks, prepend=-1))
        last = np.append(first[1:], len(values))
        yield pa.record_batch(
            [
                pa.array(blocks[first]),
                pa.array([remainders[a:b].tobytes() for a, b in zip(first, last)], pa.binary()),
                pa.array([counts[a:b].tobytes() for a, b in zip(first, last)], pa.binary()),
            ],
            ["block", "remainders", "counts"],
        )

    return prints.select("fp").mapInArrow(build, "block int, remainders binary, counts binary")


def repeated_fingerprints(filters: DataFrame, block_bits: int) -> DataFrame:
    """Merge filters block by block; the fingerprints ``fp`` that occur more than once."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for block, parts in zip(batch.column("block").to_pylist(), batch.column("parts").to_pylist()):
                remainders = np.frombuffer(b"".join(p["remainders"] for p in parts), np.uint64)
                counts = np.frombuffer(b"".join(p["counts"] for p in parts), np.int64)
                remainders, counts = counted(remainders, counts)
                found.append(remainders[counts > 1] | np.uint64(block << 64 - block_bits))
            yield pa.record_batch([pa.array(np.concatenate(found).view(np.int64))], ["fp"])

    blocks = filters.groupBy("block").agg(F.collect_list(F.struct("remainders", "counts")).alias("parts"))
    return blocks.mapInArrow(merge, "fp long")


def sift(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """The rows whose ``fp`` may be repeated: all that are, and few others while there are fewer repeated ones than bits.

    The marks are a table of bitmaps of a fixed size in all, so it is broadcast.
    """
    slot = F.shiftrightunsigned("fp", 64 - SIEVE_BITS) + 1
    marks = repeated.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.expr("shiftright(byte, cast(place % 8 as int)) & 1") == 1
    found = rows.withColumn("part", F.bitmap_bucket_number(slot)).join(F.broadcast(marks), "part")
    return found.withColumns({"byte": byte, "place": place}).where(marked).select(rows.columns)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Every document with the one that stays of those with the same text.

    Texts are equal if all their bytes are; NULL counts as empty. Returns
    ``doc_id``, ``keep_id`` (largest id among equal texts), ``group_size``,
    ``kept`` and ``text_sha256``. Only texts whose fingerprint occurs more than
    once are shuffled and compared. Rows equal in both id and text can't be told apart and are
    all kept, as are equal texts none of which has an id. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).withColumn("fp", F.xxhash64("text"))
    block_bits = block_bits_for(docs.count())
    repeated = repeated_fingerprints(partition_filters(rows, block_bits), block_bits).checkpoint()
    groups = sift(rows, repeated).join(repeated, "fp")  # a semi join would be moved ahead of the sieve
    groups = groups.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    return (
        rows.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
        .join(groups, "text_sha256", "left")
        .select(
            "doc_id",
            F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
            "text_sha256",
        )
    )
