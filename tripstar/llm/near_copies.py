"""Classes of nearly equal documents by DartMinHash signatures.

A text is the multiset of its runs of five words. Each occurrence of a run has darts of its own, thrown
at random heights in the same way wherever the run occurs; every dart belongs to one coordinate of the
signature, which keeps the lowest. Only the lowest few hundred darts of a text are ever drawn, so a
signature costs one look at each run of words, and two texts agree in a coordinate with a probability
that equals their weighted Jaccard similarity.

Texts that agree in a whole band of coordinates share a bucket. Each is compared with one leader of the
bucket, the text with the most neighbours, which joins most copies at one comparison per text. Buckets that
still hold several classes are then searched completely: their texts are dealt into blocks, and each pair
of blocks looks for links between texts of different classes. Links are then joined to classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.llm.staging import staged, unused

#: Words in a run, coordinates in a band, and bands. At a similarity of 0.8 all bands differ once in 40,000 pairs.
RUN, WIDTH, BANDS = 5, 4, 20
COORDINATES = WIDTH * BANDS

#: Texts in a block. Workers hold two blocks at a time, and a text of a bucket goes to one worker per other block.
BLOCK = 500

#: Pairs whose signatures agree less are not compared run by run: at 0.8, one pair in 5,000 agrees so little.
WORTH_COMPARING = 0.15

#: Expected darts per text; one in fifty texts has a coordinate without any and is given twice as many.
DARTS = COORDINATES * (np.log(COORDINATES) + 4)

#: Chances of at most 0, 1, 2 ... darts in a cell of the given area.
MOST_DARTS = 12


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit integers evenly over all 64-bit integers."""
    x = x + np.uint64(0x9E3779B97F4A7C15 * (salt + 1) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)) * 2.0**-53


@lru_cache
def at_most(area: float) -> np.ndarray:
    terms = np.cumprod([1.0, *(area / i for i in range(1, MOST_DARTS))])
    return np.cumsum(terms) * np.exp(-area)


def word_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The runs of five words of each text as hashes, and the number of the text each belongs to.

    Words are what white space divides, in lower case. A shorter text is one run; one without words has
    none. The n-th occurrence of a run in its text has a hash of its own, the same in every text.
    """
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(pc.fill_null(texts, ""))))
    offsets, coded = words.offsets.to_numpy().astype(np.int64), words.values.dictionary_encode()
    spelled = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    sizes = np.diff(offsets)
    if len(texts):  # a text without words is split into one empty word
        sizes = np.where(pc.equal(pc.utf8_length(pc.utf8_trim_whitespace(pc.fill_null(texts, ""))), 0).to_numpy(zero_copy_only=False), 0, sizes)
    runs = np.where(sizes > 0, np.maximum(sizes - RUN + 1, 1), 0)
    text = np.repeat(np.arange(len(sizes)), runs)
    if not len(text):
        return np.zeros(0, np.uint64), text
    first = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + offsets[:-1][text]
    end = offsets[:-1][text] + sizes[text]
    hashed = mix(np.append(spelled[coded.indices.to_numpy()], np.zeros(RUN, np.uint64)))
    x = np.zeros(len(text), np.uint64)
    for i in range(RUN):
        x = x * np.uint64(0x9E3779B97F4A7C15) + np.where(first + i < end, hashed[first + i], np.uint64(0))
    bits = max(1, int(len(sizes)).bit_length())
    x = np.sort((text.astype(np.uint64) << np.uint64(64 - bits)) | (mix(x) & np.uint64(2**(64 - bits) - 1)))
    new = np.append(True, x[1:] != x[:-1])
    at = np.arange(len(x))
    occurrence = at - np.maximum.accumulate(np.where(new, at, 0))
    # All texts keep the same low bits, whatever the size of their batch.
    run = x & np.uint64(2**44 - 1)
    return mix(run + (occurrence.astype(np.uint64) << np.uint64(44))), (x >> np.uint64(64 - bits)).astype(np.int64)


def signatures(runs: np.ndarray, text: np.ndarray, n: int, darts: float = DARTS) -> np.ndarray:
    """The height of the lowest dart per text and coordinate; infinite for texts without runs."""
    lowest = np.full(n * COORDINATES, np.inf)
    sizes = np.bincount(text, minlength=n)
    height = darts / np.maximum(sizes, 1)
    reach, low, cell = height[text], 0.0, 0
    while len(runs):
        high = 0.125 if cell == 0 else float(cell)
        seed = mix(runs, 2 * cell + 1)
        count = np.searchsorted(at_most(high - low), uniform(seed), "right")
        for j in range(int(count.max(initial=0))):
            hit = np.flatnonzero(count > j)
            dart = mix(seed[hit], 2 * j + 2)
            rank = low + (high - low) * uniform(dart)
            near = rank < reach[hit]
            place = text[hit][near] * COORDINATES + (mix(dart[near]) % np.uint64(COORDINATES)).astype(np.int64)
            np.minimum.at(lowest, place, rank[near])
        low, cell = high, cell + 1
        on = reach > low
        runs, text, reach = runs[on], text[on], reach[on]
    return lowest.reshape(n, COORDINATES)


def all_signatures(texts: pa.Array) -> np.ndarray:
    runs, text = word_runs(texts)
    found, darts = signatures(runs, text, len(texts)), DARTS
    some = np.bincount(text, minlength=len(texts)) > 0
    while (short := np.isinf(found).any(axis=1) & some).any():
        darts *= 2
        of = short[text]
        found[short] = signatures(runs[of], (np.cumsum(short) - 1)[text[of]], int(short.sum()), darts)
    return found


def text_key(text_column: str) -> Column:
    return F.xxhash64(F.coalesce(text_column, F.lit("")))


def signed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Per document its id, `key` (a hash of its text), `print` (a hash of the whole signature), `bands`
    (one hash each) and `marks` (16 bits of each coordinate)."""
    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType), *T.StructType.fromDDL("key long, print long, bands array<long>, marks binary")])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 500):
                batch = whole.slice(i, 500)
                bits = mix(all_signatures(batch.column(1)).view(np.uint64)).reshape(-1, BANDS, WIDTH)
                bands = np.zeros(bits.shape[:2], np.uint64)
                for w in range(WIDTH):
                    bands = mix(bands * np.uint64(31) + bits[:, :, w])
                whole_print = np.zeros(len(bands), np.uint64)
                for b in range(BANDS):
                    whole_print = mix(whole_print * np.uint64(31) + bands[:, b])
                marks = [x.tobytes() for x in bits.reshape(len(bits), -1).astype("<u2")]
                ends = pa.array(np.arange(len(bands) + 1) * BANDS, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(2), pa.array(whole_print.view(np.int64)), pa.ListArray.from_arrays(ends, pa.array(bands.reshape(-1).view(np.int64))), pa.array(marks, pa.binary())], names=schema.names)

    return docs.select(id_column, text_column, text_key(text_column)).mapInArrow(sign, schema)


def jaccard(x: np.ndarray, y: np.ndarray) -> float:
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both / max(1, len(x) + len(y) - both)


def similarities(a: pa.Array, b: pa.Array) -> list[float]:
    """Weighted Jaccard similarity of the runs of five words of two texts, row by row."""
    def sets(texts: pa.Array) -> list[np.ndarray]:
        runs, text = word_runs(texts)
        return np.split(runs, np.searchsorted(text, np.arange(1, len(texts))))

    return [jaccard(x, y) for x, y in zip(sets(a), sets(b))]


@F.pandas_udf(T.DoubleType())
def compared(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(np.concatenate([similarities(pa.array(a[i:i + 200]), pa.array(b[i:i + 200])) for i in range(0, len(a), 200)] or [[]]))


@F.pandas_udf(T.DoubleType())
def agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """The share of equal coordinates of two signatures."""
    x, y = (np.frombuffer(b"".join(s), "<u2").reshape(-1, COORDINATES) for s in (a, b))
    return pd.Series((x == y).mean(axis=1))


def links_between(least: float):
    """For a pair of blocks of one bucket: links that connect texts of different classes.

    Pairs that meet in several buckets are compared in that of their first common band only.
    """
    def find(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        marks = np.frombuffer(b"".join(rows["marks"]), "<u2").reshape(-1, COORDINATES)
        part, band = rows["part"].to_numpy(), rows["band"].iloc[0]
        label = pd.factorize(rows["label"])[0]
        ones, others = np.flatnonzero(part == low), np.flatnonzero(part == high)
        met = []
        for i in range(0, len(ones), 50):
            some = ones[i:i + 50]
            same = marks[some][:, None] == marks[others][None]
            agree = same.mean(axis=2)
            fit = (agree >= least - WORTH_COMPARING) & (label[some][:, None] != label[others][None])
            if low == high:
                fit &= some[:, None] < others[None]
            x, y = np.nonzero(fit)
            new = same[x, y].reshape(-1, BANDS, WIDTH).all(axis=2).argmax(axis=1) == band
            met.append(np.stack([some[x[new]], others[y[new]], -agree[x[new], y[new]] * COORDINATES], axis=1))
        met = np.concatenate(met) if met else np.zeros((0, 3))
        met = met[np.argsort(met[:, 2], kind="stable"), :2].astype(np.int64)
        used, place = np.unique(met, return_inverse=True)
        runs, text = word_runs(pa.array(rows["text"].iloc[used], pa.string()))
        runs = np.split(runs, np.searchsorted(text, np.arange(1, max(1, len(used)))))
        above = list(range(len(rows)))

        def top(x: int) -> int:
            while above[x] != x:
                above[x] = x = above[above[x]]
            return x

        links = []
        # The most alike come first: each link saves all other comparisons between its two classes.
        for (a, b), (i, j) in zip(met.tolist(), place.reshape(-1, 2).tolist()):
            x, y = top(label[a]), top(label[b])
            if x != y and jaccard(runs[i], runs[j]) >= least:
                above[x] = y
                links.append((a, b))
        ids, links = rows["id"].to_numpy(), np.array(links, np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return find


def linked(signed_texts: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """`id` and `label` of the texts that links of at least `least` similarity connect to others."""
    buckets = signed_texts.select("id", F.posexplode("bands").alias("band", "value")).select("id", "band", F.xxhash64("band", "value").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    shared = staged(buckets.join(sizes, "bucket"), "buckets")
    wanted = signed_texts.join(shared.select("id").distinct(), "id", "left_semi").select("id", "key", "marks")
    texts = staged(docs.join(wanted, "key").drop("key").dropDuplicates(["id"]), "texts")

    met = shared.groupBy("id").agg(F.sum("n").alias("met"))
    leaders = staged(shared.join(met, "id").groupBy("bucket").agg(F.max_by("id", F.struct("met", F.xxhash64("bucket", "id"))).alias("leader")), "leaders")
    led = shared.join(leaders, "bucket").filter("id != leader")
    close = led.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()
    for c in "ab":
        close = close.join(signed_texts.select(F.col("id").alias(c), F.col("marks").alias(f"marks_{c}")), c)
    close = staged(close.select("a", "b", agreement("marks_a", "marks_b").alias("agreement")).filter(F.col("agreement") >= least - WORTH_COMPARING), "agreement")
    for c in "ab":
        close = close.join(texts.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")), c)
    links = staged(close.select("a", "b", compared("text_a", "text_b").alias("similarity")).filter(F.col("similarity") >= least).select("a", "b"), "alike")
    labels = components(links)

    # Leaders have met all texts of their bucket. Of the others, those in the leader's class need no comparison with each other.
    main = leaders.join(labels.withColumnRenamed("id", "leader"), "leader", "left").select("bucket", "leader", F.coalesce("label", "leader").alias("main"))
    rest = shared.drop("n").join(labels, "id", "left").withColumn("label", F.coalesce("label", "id")).join(main, "bucket").filter("id != leader")
    rest = staged(rest.select("bucket", "band", "id", "label", (F.col("label") != F.col("main")).alias("apart")), "rest")
    open_ = rest.groupBy("bucket").agg(F.count("*").alias("n"), F.count_if("apart").alias("n_apart"), F.min("label").alias("first"), F.max("label").alias("last")).filter("first != last")
    small = F.col("n") <= BLOCK
    blocks = open_.select(
        "bucket", small.alias("small"), F.when(small, 1).otherwise(F.ceil(F.col("n_apart") / BLOCK)).cast("int").alias("apart_blocks"),
        F.when(small, 0).otherwise(F.ceil((F.col("n") - F.col("n_apart")) / BLOCK)).cast("int").alias("main_blocks"))
    free, spread = F.col("apart") | F.col("small"), F.xxhash64("id", "bucket")
    part = F.when(free, F.pmod(spread, "apart_blocks")).otherwise(F.col("apart_blocks") + F.pmod(spread, F.greatest("main_blocks", F.lit(1)))).cast("int")
    partners = F.sequence(F.lit(0), F.col("apart_blocks") + F.when(free, F.col("main_blocks")).otherwise(0) - 1)
    dealt = rest.join(blocks, "bucket").select("bucket", "band", "id", "label", part.alias("part"), F.explode(partners).alias("other"))
    dealt = dealt.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("other")
    id_type = signed_texts.schema["id"].dataType
    more = dealt.join(texts, "id").groupBy("bucket", "low", "high").applyInPandas(links_between(least), T.StructType([T.StructField(c, id_type) for c in "ab"]))
    return components(links.union(staged(more, "links-between")))


def components(edges: DataFrame) -> DataFrame:
    """`id` and `label`, the smallest id that links lead to, for each id with a link."""
    both = staged(edges.union(edges.select("b", "a")).toDF("id", "other").distinct(), "links")
    labels = staged(both.groupBy("id").agg(F.least("id", F.min("other")).alias("label")), "labels")
    while True:
        around = both.join(labels.select(F.col("id").alias("other"), "label"), "other").groupBy("id").agg(F.min("label").alias("near"))
        # The label of the label is reachable too, which halves long chains.
        jumped = labels.select(F.col("id").alias("label"), F.col("label").alias("far"))
        best = F.least("label", F.coalesce("near", "label"), F.coalesce("far", "label"))
        new = staged(
            labels.join(around, "id", "left").join(jumped, "label", "left")
            .select("id", best.alias("label"), (best != F.col("label")).alias("changed")), "labels")
        labels = new.select("id", "label")
        if new.filter("changed").isEmpty():
            return labels


def classified(docs: DataFrame, least: float, id_column: str, text_column: str) -> tuple[DataFrame, DataFrame]:
    """Per document its `id`, `key` and `label`, the class; and per `label` the `first` document and `class_size`.

    Classes are told apart by signatures, not by ids, which may be null or shared by different texts.
    """
    prints = staged(signed(docs, id_column, text_column), "signatures")
    firsts = staged(prints.groupBy("print").agg(F.min("key").alias("key"), F.first("bands").alias("bands"), F.first("marks").alias("marks")), "distinct")
    texts = docs.select(text_key(text_column).alias("key"), F.coalesce(text_column, F.lit("")).alias("text"))
    labels = linked(firsts.withColumnRenamed("print", "id"), texts, least)
    classes = firsts.select("print").join(labels.withColumnRenamed("id", "print"), "print", "left").select("print", F.coalesce("label", "print").alias("label"))
    members = staged(prints.select("id", "key", "print").join(classes, "print").drop("print"), "members")
    # Documents without an id come last.
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")).alias("first")
    return members, staged(members.groupBy("label").agg(first, F.count("*").alias("class_size")), "classes")


def near_copies(docs: DataFrame, least: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, `class_id` (the smallest id in its class) and `class_size`.

    Documents are in one class if links of at least `least` similarity connect them. Texts without words,
    null ones included, are equal to each other. Repeated rows are in the same class, each with its row.
    `class_id` is null if no document of the class has an id; different texts with one id can be in different
    classes of the same `class_id`.
    """
    members, classes = classified(docs, least, id_column, text_column)
    return members.join(classes, "label").select(F.col("id").alias(id_column), F.col("first.id").alias("class_id"), "class_size")


def one_of_each(docs: DataFrame, least: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, all columns, that are the first of their class; of repeated rows one stays."""
    _, classes = classified(docs, least, id_column, text_column)
    key, first_id, first_key = (unused(docs, name) for name in ("key", "first_id", "first_key"))
    first = classes.select(F.col("first.id").alias(first_id), F.col("first.key").alias(first_key))
    keyed = docs.withColumn(key, text_key(text_column))
    kept = keyed.join(first, F.col(id_column).eqNullSafe(F.col(first_id)) & (F.col(key) == F.col(first_key)), "left_semi")
    return kept.dropDuplicates([id_column, key]).drop(key)
