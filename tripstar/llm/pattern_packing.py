"""Pack documents into training sequences by patterns of lengths, the shortest pack first.

Only lengths matter for the plan, so it is made from their histogram. Lengths are placed from the longest
to the shortest, each into the pattern whose sequences are the shortest so far. A pattern is a range of
sequences that hold the same lengths; placing a length splits it if there are fewer documents than
sequences, and opens new sequences if no pattern has room. Ranges are then joined back to documents by
their rank among those of the same length.

One document in sixteen is loose: it is kept with its ids and cut wherever that fills what stays open.
The last loose tokens go to sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.llm.staging import staged
from tripstar.llm.tokens import encoder

#: One in so many documents is loose.
LOOSE = 16

PLACES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def measured(docs: DataFrame, tokenizer_file: str, length: int, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """One row per piece of at most `length` tokens; loose documents stay whole and have their `ids`."""
    schema = T.StructType([
        T.StructField(id_column, docs.schema[id_column].dataType),
        *T.StructType.fromDDL("start long, length long, ids_crc32 long, doc_tokens long, ids binary"),
    ])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, start, size, crc, total, kept = [], [], [], [], [], []
            for i, (ids, loose) in enumerate(zip(encoder(tokenizer_file, end_id).encode(batch.column(1)), batch.column(2).to_pylist(), strict=True)):
                n = len(ids) // 4
                for a in (0,) if loose else range(0, n, length):
                    b = n if loose else min(n, a + length)
                    row.append(i), start.append(a), size.append(b - a), total.append(n)
                    crc.append(None if loose else zlib.crc32(ids[4 * a:4 * b])), kept.append(ids if loose else None)
            numbers = [pa.array(x, pa.int64()) for x in (start, size, crc, total)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int64())), *numbers, pa.array(kept, pa.binary())], names=schema.names)
        encoder(tokenizer_file, end_id).forget()

    loose = F.pmod(F.xxhash64(id_column), F.lit(LOOSE)) == 0
    return docs.select(id_column, text_column, loose).mapInArrow(measure, schema)


def plan_patterns(counts: dict[int, int], size: int) -> tuple[list[tuple[int, int, int, int]], list[tuple[int, int, int]], int]:
    """Place `counts[length]` documents of each length in sequences of `size` tokens.

    Returns ranges (length, first rank, first sequence, offset), patterns with room left (tokens in use,
    first sequence, sequences), and the number of sequences.
    """
    open_: list[tuple[int, int, int]] = []
    ranges, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            if not open_ or open_[0][0] + length > size:
                new = -(-left // (size // length))
                heapq.heappush(open_, (0, sequences, new))
                sequences += new
            used, first, many = heapq.heappop(open_)
            here = min(many, left)
            ranges.append((length, rank, first, used))
            if used + length < size:
                heapq.heappush(open_, (used + length, first, here))
            if many > here:
                heapq.heappush(open_, (used, first + here, many - here))
            rank, left = rank + here, left - here
    return ranges, open_, sequences


def loose_slots(open_: list[tuple[int, int, int]], sequences: int, tokens: int, size: int) -> np.ndarray:
    """Where a stream of loose tokens goes: rows of (first token, slot size, first sequence, offset).

    Each row stands for slots of one size in consecutive sequences, up to the first token of the next row.
    """
    slots, at = [], 0
    for used, first, many in sorted(open_):  # the largest gaps first
        if at < tokens:
            slots.append((at, size - used, first, used))
            at += many * (size - used)
    rest = max(0, tokens - at)
    if rest >= size:
        slots.append((at, size, sequences, 0))
        at, sequences = at + rest // size * size, sequences + rest // size
    for power in reversed(range((rest % size).bit_length())):
        if rest % size >> power & 1:
            slots.append((at, 1 << power, sequences, 0))
            at, sequences = at + (1 << power), sequences + 1
    return np.array([*slots, (at, 1, sequences, 0)], np.int64)


def with_earlier(pieces: DataFrame, by: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of `value` over all earlier rows of the same `by`.

    Rows are in the order of the stored table: files by name, rows by position. Sums are worked out within
    each file and then over files, so that no task sees all rows of a large group.
    """
    groups = [*by, "_file"]
    files = pieces.groupBy(*groups).agg(F.sum(value).alias("_sum"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_sum").over(earlier.partitionBy(*by).orderBy("_file")), F.lit(0))
    within = F.coalesce(F.sum(value).over(earlier.partitionBy(*groups).orderBy("_row")), F.lit(0))
    return (
        pieces.withColumn("_within", within).join(files.select(*groups, before.alias("_before")), groups)
        .withColumn(name, F.col("_before") + F.col("_within")).drop("_before", "_within")
    )


def pack_by_patterns(
    docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, an end id after each, and pack them into sequences of at most `length` tokens.

    One row per piece: the document's id, `start` (its tokens before the piece), `length`, `ids_crc32` (of the
    ids as little-endian unsigned 32-bit integers), `doc_tokens`, `sequence_id`, and `offset` in the sequence.
    Only loose documents and those longer than a sequence are cut. Null and empty texts hold the end id alone,
    repeated rows are packed each, other columns are not read, and an empty table gives no rows.
    """
    stored = staged(measured(docs, tokenizer_file, length, end_id, id_column, text_column), "measured")
    pieces = stored.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"), F.lit(1).alias("_one"))
    whole, loose = pieces.filter("ids is null").drop("ids"), pieces.filter("ids is not null")
    counts = {r["length"]: r["n"] for r in whole.groupBy("length").agg(F.count("*").alias("n")).collect()}  # `length` rows at most
    ranges, open_, sequences = plan_patterns(counts, length)
    slots = loose_slots(open_, sequences, loose.agg(F.sum("length")).first()[0] or 0, length)
    schema = T.StructType([stored.schema[id_column], *T.StructType.fromDDL(PLACES)])
    return (
        _in_patterns(with_earlier(whole, ["length"], "_one", "_rank"), sorted(ranges), id_column, schema)
        .unionByName(_in_slots(with_earlier(loose, [], "length", "_position"), slots, id_column, schema))
    )


def _in_patterns(ranked: DataFrame, ranges: list[tuple[int, int, int, int]], id_column: str, schema: T.StructType) -> DataFrame:
    size, first, sequence, offset = np.array(ranges, np.int64).reshape(-1, 4).T
    keys = (size << 44) + first

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column(5).to_numpy()
            at = np.searchsorted(keys, (batch.column(2).to_numpy() << 44) + rank, "right") - 1
            places = pa.array(sequence[at] + rank - first[at]), pa.array(offset[at])
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *places], names=schema.names)

    return ranked.select(id_column, "start", "length", "ids_crc32", "doc_tokens", "_rank").mapInArrow(place, schema)


def _in_slots(loose: DataFrame, slots: np.ndarray, id_column: str, schema: T.StructType) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, pieces = [], []
            for i, (ids, position) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)):
                n, done = len(ids) // 4, 0
                at = int(np.searchsorted(slots[:, 0], position, "right")) - 1
                while done < n:
                    begin, size, sequence, offset = slots[at].tolist()
                    slot, filled = divmod(position + done - begin, size)
                    take = min(size - filled, n - done)
                    row.append(i)
                    pieces.append((done, take, zlib.crc32(ids[4 * done:4 * (done + take)]), n, sequence + slot, offset + filled))
                    done += take
                    at += position + done >= slots[at + 1, 0]
            numbers = np.array(pieces, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int64())), *map(pa.array, numbers)], names=schema.names)

    return loose.select(id_column, "ids", "_position").mapInArrow(cut, schema)
