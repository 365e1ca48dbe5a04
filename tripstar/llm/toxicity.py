"""Severity of toxic language by cumulative-link ordinal regression.

A document's severity is one of a few ordered grades, 0 meaning none. One set of weights over sparse
text features gives a document a position on a line; ordered thresholds cut that line into grades:
P(grade <= j) = sigmoid(threshold_j - weights . features). The thresholds share the weights, so rare
high grades learn from the common low ones. The reported score is the expected grade.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.samples import labelled_sample
from tripstar.llm.staging import staged

WORD = re.compile(r"[^\W\d_]+")

#: Word starts of these lengths are features: they join the inflected forms of a word.
STEMS = (4, 5, 7)


def text_features(text: str | None) -> set[str]:
    """The distinct word starts of a whole text, in lower case; none for null."""
    words = set(WORD.findall((text or "").lower()))
    return {w[:n] for n in STEMS for w in words if len(w) >= n or n == STEMS[0]}


@dataclass(frozen=True)
class SeverityModel:
    """Weights per feature and ascending thresholds between grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def above(self, text: str | None) -> np.ndarray:
        """P(grade > j) for each threshold j."""
        at = sum(map(self.weights.get, self.weights.keys() & text_features(text)))
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - at, -500, 500)))


def choose_features(sample: DataFrame, limit: int) -> list[tuple[str, bool]]:
    """Of rows with `label` and an array `features`, up to `limit` features by how much their frequency
    differs between label 0 and the others (chi-square), and whether each marks the others, being ten
    times as frequent there."""
    bad = F.col("label") > 0
    n, n_bad = sample.agg(F.count("*"), F.count(F.when(bad, 1))).first()
    counts = sample.select(bad.alias("bad"), F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count("*").alias("c"), F.count(F.when(F.col("bad"), 1)).alias("b")).filter("c >= 5")
    expected = F.col("c") * n_bad / max(n, 1)
    spread = expected * (1 - n_bad / max(n, 1)) * (1 - F.col("c") / max(n, 1)) + 1e-9
    marks = F.col("b") * max(n - n_bad, 1) > 10 * (F.col("c") - F.col("b") + 0.5) * max(n_bad, 1)
    best = counts.select("feature", ((F.col("b") - expected) ** 2 / spread).alias("score"), marks.alias("marks"))
    return [(r["feature"], r["marks"]) for r in best.filter("score > 10").orderBy(F.desc("score"), "feature").limit(limit).collect()]


def graded(hits: np.ndarray, toxic: np.ndarray, grades: int = 3) -> np.ndarray:
    """Grades for labels that only say whether a text is toxic.

    Toxic texts are ranked by `hits`, how many features they hold that mark toxic texts, and split into
    `grades` groups of about equal size.
    """
    grade = np.zeros(len(hits), int)
    if (toxic > 0).any():
        cuts = np.quantile(hits[toxic > 0], np.arange(1, grades) / grades)
        grade[toxic > 0] = 1 + (hits[toxic > 0, None] > cuts).sum(axis=1)
    return grade


def fit_severity(names: list[str], columns: list[list[int]], grade: np.ndarray, steps: int = 800, penalty: float = 3e-5) -> SeverityModel:
    """Maximum likelihood of the ordered grades with an L2 penalty, by gradient steps.

    `columns` has the numbers of the features in `names` that each text holds.
    With a single grade in the sample every text gets that grade.
    """
    values = np.unique(grade)
    top = int(grade.max()) if len(grade) else 0
    if len(values) < 2:
        return SeverityModel({}, tuple(np.where(np.arange(max(top, 1)) < top, -20.0, 20.0)))
    rows = np.repeat(np.arange(len(columns)), [len(x) for x in columns])
    cols = np.array([i for x in columns for i in x], int)
    share = np.clip(np.array([(grade <= j).mean() for j in range(top)]), 1e-3, 1 - 1e-3)
    p = np.concatenate([np.zeros(len(names)), np.log(share / (1 - share))])
    mean, square, k = np.zeros_like(p), np.zeros_like(p), len(names)
    for step in range(1, steps + 1):
        line = np.bincount(rows, p[cols], len(grade))
        cuts = np.concatenate([[-np.inf], p[k:], [np.inf]])
        with np.errstate(over="ignore"):
            upper, lower = 1 / (1 + np.exp(line - cuts[grade + 1])), 1 / (1 + np.exp(line - cuts[grade]))
        inside = np.maximum(upper - lower, 1e-9)
        g = np.zeros_like(p)
        g[:k] = np.bincount(cols, (1 - upper - lower)[rows], k) / len(grade) + penalty * p[:k]
        for j in range(top):
            g[k + j] = (np.sum((lower * (1 - lower) / inside)[grade == j + 1]) - np.sum((upper * (1 - upper) / inside)[grade == j])) / len(grade)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        p -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        p[k:] = np.maximum.accumulate(p[k:] + 1e-3 * np.arange(top)) if top > 1 else p[k:]
    return SeverityModel({f: float(x) for f, x in zip(names, p) if abs(x) > 1e-3}, tuple(p[k:].tolist()))


def train_severity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", limit: int = 8000, max_features: int = 2000,
    id_column: str = "doc_id", text_column: str = "text",
) -> SeverityModel:
    """Fit the model on up to `limit` labelled documents; a label of two values is graded first.

    Copies of a text count once. Without any labelled document no text is toxic.
    """
    extract = F.udf(lambda text: sorted(text_features(text)), "array<string>")
    sample = labelled_sample(docs, labels, label, limit, id_column, text_column).dropDuplicates(["text"])
    sample = staged(sample.select("label", extract("text").alias("features")), "severity-sample")
    chosen = choose_features(sample, max_features)
    at = {f: i for i, (f, _) in enumerate(chosen)}
    number = F.udf(lambda features: [at[f] for f in features if f in at], "array<int>")
    rows = sample.select("label", number("features").alias("columns")).collect()  # `limit` rows at most
    columns, grade = [r["columns"] for r in rows], np.array([r["label"] for r in rows], int)
    if len(grade) and grade.max() <= 1:
        marks = np.array([m for _, m in chosen], int)
        grade = graded(np.array([marks[c].sum() if c else 0 for c in columns]), grade)
    return fit_severity([f for f, _ in chosen], columns, grade)


def severity(text: Column, model: SeverityModel) -> Column:
    """struct<severity, toxic>: the expected grade, and the probability of any grade above 0."""
    @F.pandas_udf("severity double, toxic double")
    def score(texts: pd.Series) -> pd.DataFrame:
        above: Iterable[np.ndarray] = map(model.above, texts)
        return pd.DataFrame([(float(a.sum()), float(a[0])) for a in above], columns=["severity", "toxic"])

    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, `severity` (expected grade), `probability` of being toxic, `is_toxic`.

    Null and empty texts have no features and are judged by the thresholds alone, that is not toxic
    unless most labelled texts are. Repeated rows are scored each.
    """
    model = train_severity(docs, labels, id_column=id_column, text_column=text_column)
    scored = docs.select(id_column, severity(F.col(text_column), model).alias("_s"))
    return scored.select(id_column, F.col("_s.severity").alias("severity"), F.col("_s.toxic").alias("probability"), (F.col("_s.toxic") >= threshold).alias("is_toxic"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, all columns, that are not toxic."""
    model = train_severity(docs, labels, id_column=id_column, text_column=text_column)
    return docs.filter(severity(F.col(text_column), model)["toxic"] < threshold)
