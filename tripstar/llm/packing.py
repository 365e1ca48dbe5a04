"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only lengths decide how well pieces fit together, so the plan is made from the histogram of piece
lengths, which has at most one entry per length whatever the number of documents:

1. Take the longest piece left and look for one, two or three others whose lengths add up to exactly
   the rest of its sequence. Use the combination as often as its lengths are available.
2. Place what has no exact complement by best fit, the longest pieces first.

The plan says for ranges of pieces of one length (the first 900 of length 731, say) which sequences
and offsets they take. Pieces are numbered within their length in many small groups, so a length that
holds most of the pieces is numbered by many tasks.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.llm.staging import staged
from tripstar.llm.tokens import encoder

#: Groups in which the pieces of one length are numbered.
GROUPS = 256


def cut_documents(
    docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 0,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Tokenize whole texts and cut those longer than a sequence; one row per piece.

    All pieces of a cut document are `length` tokens long except the first, which takes the
    remainder. A null or empty text is one piece that holds the end id. Other columns are ignored.
    """
    schema = T.StructType([
        T.StructField(id_column, docs.schema[id_column].dataType),
        T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType()),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, piece, start, size, crc = [], [], [], [], []
            for i, ids in enumerate(encoder(tokenizer_file, end_id).encode(batch.column(1))):
                n = len(ids) // 4
                cuts = [0, *range(n % length or length, n + 1, length)] if n > length else [0, n]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    row.append(i), piece.append(k), start.append(a), size.append(b - a)
                    crc.append(zlib.crc32(ids[4 * a:4 * b]))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(crc, pa.int64()),
            ], names=schema.names)
        encoder(tokenizer_file, end_id).forget()

    return docs.select(id_column, text_column).mapInArrow(cut, schema)


def exact_partners(left: np.ndarray, gap: int, no_pair: np.ndarray) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to `gap`, the longest first; None if there are none."""
    if left[gap]:
        return (gap,)
    pair = _pair(left, gap, no_pair)
    if pair:
        return pair
    for a in (np.flatnonzero(left[1:gap]) + 1)[::-1].tolist():
        if no_pair[gap - a]:
            continue
        pair = _pair(left, gap - a, no_pair)
        if pair and all(left[x] >= n for x, n in Counter((a, *pair)).items()):
            return (a, *pair)
    return None


def _pair(left: np.ndarray, gap: int, no_pair: np.ndarray) -> tuple[int, int] | None:
    if gap < 2 or no_pair[gap]:
        return None
    a = np.arange((gap + 1) // 2, gap)
    fits = np.flatnonzero((left[a] > 0) & (left[gap - a] > (a == gap - a)))
    if not len(fits):
        no_pair[gap] = True  # counts only fall, so this sum stays out of reach
        return None
    longest = int(a[fits[-1]])
    return longest, gap - longest


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Place `counts[length]` pieces of each length in sequences of `size` tokens.

    Returns ranges (length, first piece, pieces, first sequence, offset): piece first + i of that
    length lies in sequence first + i at the offset. Sequences are gapless from offset 0.
    """
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    used: Counter[int] = Counter()
    ranges: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def place(length: int, times: int, sequence: int, offset: int) -> None:
        ranges.append((length, used[length], times, sequence, offset))
        used[length] += times
        left[length] -= times

    no_pair = np.zeros(size + 1, bool)
    rest: dict[int, int] = {}
    for longest in range(size, 0, -1):
        while left[longest]:
            gap = size - longest
            left[longest] -= 1  # the piece itself is no partner of its own
            partners = exact_partners(left, gap, no_pair.copy() if gap > longest else no_pair) if gap else ()
            left[longest] += 1
            if partners is None:
                rest[longest], left[longest] = int(left[longest]), 0
                break
            lengths = (longest, *partners)
            times = min(int(left[x]) // n for x, n in Counter(lengths).items())
            offset = 0
            for x in lengths:
                place(x, times, sequences, offset)
                offset += x
            sequences += times

    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, sequences)
    for length, n in sorted(rest.items(), reverse=True):
        left[length] = n
        while left[length]:
            fitting = min((g for g, open_ in room.items() if g >= length and open_), default=None)
            if fitting is None:
                first, many = sequences, max(1, int(left[length]) // (size // length))
                sequences += many
                fitting = size
            else:
                first, many = room[fitting].pop()
            here = min(many, int(left[length]))
            place(length, here, first, size - fitting)
            if fitting > length:
                room[fitting - length].append((first, here))
            if many > here:
                room[fitting].append((first + here, many - here))
    return ranges


def pack_pieces(pieces: DataFrame, length: int = 2048, id_column: str = "doc_id") -> DataFrame:
    """Add `sequence_id` and `offset` to the rows of `cut_documents`.

    Give stored rows: they are read several times. Repeated rows are packed as often as they occur.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = sorted(plan_sequences(counts, length))
    keys = np.array([(n << 44) + first for n, first, *_ in plan], np.int64)
    first, sequence, offset = (np.array([r[i] for r in plan], np.int64) for i in (1, 3, 4))

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (size.to_numpy(np.int64) << 44) + number.to_numpy(np.int64), "right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + number.to_numpy(np.int64) - first[at], "offset": offset[at]})

    return numbered(pieces, id_column).withColumn("placed", place("length", "number")).select(*pieces.columns, "placed.*")


def numbered(pieces: DataFrame, id_column: str) -> DataFrame:
    """Number the pieces of each length from 0, without a gap, in `number`."""
    group: Column = F.pmod(F.xxhash64(id_column, "piece"), F.lit(GROUPS)).cast("int")
    grouped = pieces.withColumn("_group", group)
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        grouped.groupBy("length", "_group").agg(F.count("*").alias("_n"))
        .select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    )
    order = Window.partitionBy("length", "_group").orderBy(id_column, "piece", "start", "ids_crc32")
    return (
        grouped.withColumn("_row", F.row_number().over(order))
        .join(starts, ["length", "_group"])
        .withColumn("number", F.col("_before") + F.col("_row") - 1)
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 0,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Tokenize, cut and pack documents.

    One row per piece: the document's id, `piece` from 0, `start` (the document's tokens before it),
    `length`, `ids_crc32` of its little-endian 32-bit ids, `sequence_id` and `offset` in the sequence.
    Null and empty texts hold the end id alone; an empty table gives no rows.
    """
    pieces = staged(cut_documents(docs, tokenizer_file, length, end_id, id_column, text_column), "pieces")
    return pack_pieces(pieces, length, id_column)
