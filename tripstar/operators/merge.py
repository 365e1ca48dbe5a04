"""What a merge does with a row, and how two versions of a row are told apart."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.operators.checks import key_bit

INSERT, UPDATE, UNCHANGED = "insert", "update", "unchanged"
# Places for marks of keys. With 64 to a row they take about 100 MB in each task's process, however many keys there are.
MARKS = 2 ** 27


def differs(left: Iterable[Column], right: Iterable[Column]) -> Column:
    """True if any pair differs, NULLs compared as values."""
    cond = F.lit(False)
    for a, b in zip(left, right):
        cond = cond | ~a.eqNullSafe(b)
    return cond


def _place(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(MARKS))


def key_marks(keys: DataFrame, key: str) -> DataFrame:
    """A mark for each integer key, at a place that follows from its hash; for `marked`."""
    place = _place(key)
    return keys.groupBy(F.shiftright(place, 6).alias("_word")).agg(F.bit_or(key_bit(place)).alias("_bits"))


def marked(rows: DataFrame, key: str, marks: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose key has a mark: all with a marked key and few others, found without shuffling `rows`.

    With `how` "left_anti" it gives the other rows, of which none has a marked key.
    """
    place = _place(key)
    has_mark = (F.shiftright(place, 6) == F.col("_word")) & (F.col("_bits").bitwiseAND(key_bit(place)) != 0)
    return rows.join(F.broadcast(marks), has_mark, how)
