"""Find benchmark items in documents, also with small changes.

An item may differ from a passage by a budget of edits. Cut into one piece more than that budget, at
least one piece of it must stand unchanged in the passage. All pieces are searched at once, and only
around the places where one occurs is the edit distance worked out, a whole column at a time, with
Myers' bit-parallel method.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property, reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.staging import staged

#: Characters of benchmark items that one pass over the documents searches for.
ITEM_CHARS_A_PASS = 8_000_000


def normal(text: str | None) -> str:
    """Lower case, with one space for each run of white space."""
    return " ".join((text or "").lower().split())


def closest(pattern: str, text: str, budget: int) -> tuple[int, int] | None:
    """The fewest edits between `pattern` and any part of `text`, and where that part ends.

    None if they are more than `budget`.
    """
    m, n = len(pattern), len(text)
    where: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        where[c] |= 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    plus, minus, distance = full, 0, m
    best = None
    for j, c in enumerate(text):
        eq = where.get(c, 0)
        vertical = eq | minus
        horizontal = (((eq & plus) + plus) ^ plus) | eq
        up, down = minus | (full & ~(horizontal | plus)), plus & horizontal
        if up & top:
            distance += 1
        elif down & top:
            distance -= 1
        up, down = up << 1, down << 1
        plus, minus = (down | ~(vertical | up)) & full, up & vertical & full
        if distance <= budget and (best is None or distance < best[0]):
            best = distance, j + 1
        if best is None and distance - (n - j - 1) > budget:
            return None
    return best


@dataclass(frozen=True)
class ItemSearch:
    """Searches texts for items, given as (id, normalised text)."""

    items: tuple[tuple[int, str], ...]
    error_rate: float
    min_chars: int

    def __reduce__(self):
        return ItemSearch, (self.items, self.error_rate, self.min_chars)

    def budget(self, item: str) -> int:
        return int(len(item) * self.error_rate) if len(item) >= self.min_chars else 0

    @cached_property
    def pieces(self):
        import ahocorasick

        places: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for k, (_, item) in enumerate(self.items):
            n = self.budget(item) + 1
            cuts = [len(item) * i // n for i in range(n + 1)]
            for a, b in zip(cuts, cuts[1:]):
                places[item[a:b]].append((k, a))
        found = ahocorasick.Automaton()
        for piece, at in places.items():
            found.add_word(piece, (len(piece), at))
        found.make_automaton()
        return found

    def matches(self, text: str | None) -> list[tuple[int, int, int]]:
        """(item id, edits, end in the normalised text) of each item in the text, at its closest place."""
        whole = normal(text)
        best: dict[int, tuple[int, int]] = {}
        tried: set[tuple[int, int]] = set()
        if not self.items or not whole:
            return []
        for end, (size, places) in self.pieces.iter(whole):
            for k, offset in places:
                item = self.items[k][1]
                budget = self.budget(item)
                start = end + 1 - size - offset
                if len(item) < self.min_chars:
                    # Such a piece is a whole item.
                    if k not in best and not (whole[start - 1:start].isalnum() and item[0].isalnum() or whole[end + 1:end + 2].isalnum() and item[-1].isalnum()):
                        best[k] = 0, end + 1
                    continue
                # Pieces of one passage point to starts at most twice the budget apart.
                cell = start // (2 * budget + 1)
                if best.get(k, (1,))[0] == 0 or (k, cell) in tried:
                    continue
                tried.add((k, cell))
                a = max(0, cell * (2 * budget + 1) - budget)
                got = closest(item, whole[a:(cell + 1) * (2 * budget + 1) + len(item) + budget], budget)
                if got and got[0] < best.get(k, (budget + 1,))[0]:
                    best[k] = got[0], a + got[1]
        return [(self.items[k][0], edits, end) for k, (edits, end) in sorted(best.items())]


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items in blocks of a bounded size, of which one at a time is fetched."""

    items: DataFrame
    error_rate: float
    min_chars: int
    blocks: int

    @classmethod
    def of(cls, benchmark: DataFrame, error_rate: float, min_chars: int, id_column: str, text_column: str) -> Benchmark:
        items = benchmark.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).dropna()
        chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
        return cls(items, error_rate, min_chars, 1 + chars // ITEM_CHARS_A_PASS)

    def block(self, number: int) -> ItemSearch:
        rows = self.items.filter(F.pmod(F.xxhash64("text"), F.lit(self.blocks)) == number).distinct().collect()
        texts = sorted({(r["id"], normal(r["text"])) for r in rows})
        return ItemSearch(tuple((i, t) for i, t in texts if t), self.error_rate, self.min_chars)


def item_matches(text: Column, search: ItemSearch) -> Column:
    @F.pandas_udf("array<struct<item_id: long, edits: int, end: int>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"item_id": i, "edits": e, "end": at} for i, e, at in search.matches(t)] for t in texts], dtype=object)

    return find(text)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.08, min_chars: int = 40,
    id_column: str = "doc_id", text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """One row per document and benchmark item in it: the document's id, `item_id`, `edits` (the fewest
    between the item and a passage) and `end` (of that passage, in the lower-case text with single spaces).

    Up to `error_rate` edits per character of the item count as the same text. Items shorter than `min_chars`
    count only unchanged and as whole words. Items that are null, empty or without an id match nothing, nor do null
    and empty documents. Repeated rows are searched each.
    """
    items = Benchmark.of(benchmark, error_rate, min_chars, item_id_column, item_text_column)
    found = []
    for b in range(items.blocks):
        hits = docs.select(id_column, F.explode(item_matches(F.col(text_column), items.block(b))).alias("_m")).select(id_column, "_m.*")
        found.append(hits if b == items.blocks - 1 else staged(hits, "leaks"))
    return reduce(DataFrame.union, found)


def without_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.08, min_chars: int = 40, text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The documents, all columns, that hold no benchmark item (see `find_leaks`)."""
    items = Benchmark.of(benchmark, error_rate, min_chars, item_id_column, item_text_column)
    for b in range(items.blocks):
        docs = docs.filter(F.size(item_matches(F.col(text_column), items.block(b))) == 0)
        docs = docs if b == items.blocks - 1 else staged(docs, "searched")
    return docs
