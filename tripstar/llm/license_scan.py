"""Find licence phrases and notices by diagonal voting, with DataFrame operations only.

Every pair of neighbouring words of a text is looked up among the word pairs of the templates. A hit at
word p of the text and word q of a template votes for the template standing at p - q: all hits of one
copy lie on that diagonal. Inserted or missing words shift it a little, so close diagonals of a longer
notice are merged. The merged hits are then checked: only those count that match different places of the
notice, in its order and within a passage of about its length. A phrase has to be matched in full.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Everything that no word contains, once A-Z are lower case.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """Lower-case words to look for; an exact one has to match word for word."""

    label: str
    text: str
    exact: bool = False


PHRASES = (
    Template("mit", "mit license", exact=True),
    Template("apache", "apache license", exact=True),
    Template("gpl", "general public license", exact=True),
)

#: First sentences of the notices that licences ask to put into files.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Template("cc", "this work is licensed under a creative commons attribution license"),
)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def in_order(hits: Column, pairs: Column, length: Column, repeats: int) -> Column:
    """The most places of a template that hits match in its order, within `length` words of the text.

    Hits are (word of the text, minus the place in the template), sorted; `repeats` is how often a pair of
    words occurs in one template at most.
    """
    def longer(best: Column, hit: Column) -> Column:
        """`best` has for each place the most hits in order that end there."""
        place = -hit["back"]
        before = F.coalesce(F.array_max(F.slice(best, 1, place)), F.lit(0))
        return F.transform(best, lambda n, q: F.when(q == place, F.greatest(n, before + 1)).otherwise(n))

    def starting(first: Column, i: Column) -> Column:
        near = F.filter(F.slice(hits, i + 1, length * repeats), lambda h: h["word"] < first["word"] + length)
        return F.aggregate(near, F.array_repeat(F.lit(0), pairs), longer, F.array_max)

    return F.array_max(F.transform(hits, starting))


def scan_licenses(
    docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES, coverage: float = 0.8, slack: int = 3,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per document: its id, `n_words`, `n_base` (places of exact phrases), `first_word` and
    `last_word` (where the first and the last of them start, null without any), `base_labels` and
    `labels` (those of exact phrases, and all; sorted, joined by commas, empty if none) and `score`, the
    largest matched share of any template found.

    Null and empty texts have no words and no labels. Rows with the same id and text each get the
    same result.
    """
    spark = docs.sparkSession
    pairs = [
        (i, q, a, b, t.label, t.exact, len(w) - 1)
        for i, t in enumerate(templates) for w in [t.text.split()] for q, (a, b) in enumerate(zip(w, w[1:]))
    ]
    repeats = max(Counter((i, a, b) for i, _, a, b, *_ in pairs).values(), default=1)
    known = spark.createDataFrame(pairs, "template int, at int, a string, b string, label string, exact boolean, pairs int")
    known = known.select(F.xxhash64("a", "b").alias("pair"), "template", "at", "label", "exact", "pairs")

    text = F.col(text_column)
    keyed = docs.select(F.col(id_column).alias("_id"), F.xxhash64(text).alias("_text"), words_of(text).alias("_words"))
    hashes = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1)))
    rolled = keyed.select("_id", "_text", F.posexplode(hashes).alias("_at", "pair"))
    key = [F.col("_id"), F.col("_text"), "template", "label", "exact", "pairs"]
    # The templates are a short list that the caller gives, whatever the number of documents.
    hits = rolled.join(F.broadcast(known), "pair").select(*key, "_at", (F.col("_at") - F.col("at")).alias("diagonal")).distinct()
    lines = hits.groupBy(*key, "diagonal").agg(F.collect_list("_at").alias("words"), F.min("_at").alias("first"))

    order = Window.partitionBy("_id", "_text", "template").orderBy("diagonal")
    apart = (F.col("diagonal") - F.lag("diagonal").over(order)) > F.when(F.col("exact"), 0).otherwise(slack)
    places = F.transform("words", lambda w: F.struct(w.alias("word"), (F.col("diagonal") - w).alias("back")))
    # A gap of up to `slack` words costs at least one pair, and only so many may be missing.
    length = (F.col("pairs") + slack * F.floor((1 - coverage) * F.col("pairs") + 1e-9)).cast("int")
    different = F.size(F.array_distinct(F.transform("hits", lambda h: h["back"])))
    matched = F.when(F.col("exact") | (different < coverage * F.col("pairs")), different).otherwise(in_order(F.col("hits"), F.col("pairs"), length, repeats))
    spans = (
        lines.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("_span", F.sum("_new").over(order))
        .groupBy(*key, "_span").agg(F.array_sort(F.flatten(F.collect_list(places))).alias("hits"), F.min("first").alias("first"))
        .withColumn("share", matched / F.col("pairs"))
        .filter(F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(coverage))
    )
    exact = F.col("exact")
    joined = lambda labels: F.concat_ws(",", F.array_sort(labels))
    found = spans.groupBy("_id", "_text").agg(
        F.count(F.when(exact, 1)).alias("n_base"), F.min(F.when(exact, F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("first"))).cast("long").alias("last_word"),
        joined(F.collect_set(F.when(exact, F.col("label")))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"), F.max("share").alias("score"),
    )
    counted = docs.select(F.col(id_column).alias("_id"), F.xxhash64(text).alias("_text"), F.size(words_of(text)).cast("long").alias("n_words"))
    same = counted["_id"].eqNullSafe(found["_id"]) & (counted["_text"] == found["_text"])
    return counted.join(found, same, "left").select(
        counted["_id"].alias(id_column), "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
