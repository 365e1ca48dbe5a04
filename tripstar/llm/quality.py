"""Document quality by a classifier and hierarchical empirical Bayes over sites.

A small logistic model judges each text by its own signs of junk: shouting, stray symbols, words and
lines said again and again. What it finds is averaged per site and per section of a site; each average
is drawn towards the level above it, the more so the fewer documents it rests on. How strongly is
estimated from how much sites really differ. A document's odds are then its own evidence times what its
section says about it beforehand.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.samples import labelled_sample
from tripstar.llm.staging import staged

EVERY = bytes(range(256))
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PLAIN = b".,;:'\"()-?"
SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in PLAIN)
NOT_UPPER, NOT_SYMBOL, NOT_DIGIT = (bytes(c for c in EVERY if c not in kept) for kept in (UPPER, SYMBOLS, b"0123456789"))


def text_signs(text: str | None) -> tuple[float, ...]:
    """Signs of junk in a whole text, each from 0 to about 1; all 0 for null and empty texts."""
    if not text:
        return (0.0,) * 7
    raw, words, lines = text.encode("utf-8", "replace"), text.split(), text.split("\n")
    n, n_words = len(raw), max(1, len(words))
    return (
        len(raw.translate(None, NOT_UPPER)) / n,
        len(raw.translate(None, NOT_SYMBOL)) / n,
        len(raw.translate(None, NOT_DIGIT)) / n,
        sum(map(eq, words, islice(words, 1, None))) / n_words,
        1 - len(set(lines)) / len(lines),
        1 - len(set(words)) / n_words,
        min(1.0, np.log1p(n_words) / 10),
    )


def expand(signs: np.ndarray) -> np.ndarray:
    """Signs, their square roots (which tell small shares from none) and a constant."""
    return np.hstack([signs, np.sqrt(signs), np.ones((len(signs), 1))])


def fit_logistic(signs: np.ndarray, good: np.ndarray, penalty: float = 0.3, steps: int = 30) -> np.ndarray:
    """Weights of a penalised logistic regression, by Newton steps."""
    x = expand(signs)
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(len(w))
    ridge[-1, -1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (good - p) - ridge @ w)
        w += step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
    return w


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = 20_000, id_column: str = "doc_id", text_column: str = "text") -> np.ndarray:
    """Fit the text model on up to `limit` labelled documents; without labels all weights are 0."""
    signs = F.udf(lambda text: [float(x) for x in text_signs(text)], "array<double>")
    rows = labelled_sample(docs, labels, label, limit, id_column, text_column).select(signs("text").alias("signs"), "label").toPandas()
    if rows.empty:
        return np.zeros(15)
    return fit_logistic(np.array(rows["signs"].tolist()), (rows["label"] > 0).to_numpy(float))


def evidence(text: Column, weights: np.ndarray) -> Column:
    """The text's own log-odds of being good, at most 12 either way."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        signs = np.array([text_signs(t) for t in texts], float).reshape(-1, 7)
        return pd.Series(np.clip(expand(signs) @ weights, -12, 12))

    return score(text)


def logit(p: Column) -> Column:
    return F.log(p / (1 - p))


@dataclass(frozen=True)
class Shrinkage:
    """The overall rate of good documents, and how many documents a level's parent counts for."""

    rate: float
    weight: float


def shrinkage(groups: DataFrame) -> Shrinkage:
    """Method of moments over groups with `n` documents and `good` expected good ones."""
    rate = F.sum("good") / F.sum("n")
    total = groups.agg(F.sum("n").alias("n"), F.sum("good").alias("good"), F.count("*").alias("k"), F.sum(F.col("n") * F.col("n")).alias("nn"), F.sum(F.col("good") ** 2 / F.col("n")).alias("gg"), rate.alias("rate")).first()
    if not total["n"]:
        return Shrinkage(0.5, 1.0)
    n, k, m = float(total["n"]), total["k"], min(max(total["rate"], 1e-3), 1 - 1e-3)
    between = total["gg"] - n * m * m - (k - 1) * m * (1 - m)
    variance = between / max(n - total["nn"] / n, 1e-9) if k > 1 else 0.0
    return Shrinkage(m, float(np.clip(m * (1 - m) / max(variance, 1e-9) - 1, 1.0, 1e6)))


def site_priors(judged: DataFrame) -> DataFrame:
    """From rows of (site, section, p), the log-odds that each section adds to its documents'.

    Null sites and sections are groups of their own.
    """
    sections = staged(judged.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("p").alias("good")), "sections")
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    over_sites, over_sections = shrinkage(sites), shrinkage(sections)
    site_rate = (F.col("good") + over_sites.weight * over_sites.rate) / (F.col("n") + over_sites.weight)
    sites = sites.select(F.col("site").alias("_site"), site_rate.alias("site_rate"))
    rate = (F.col("good") + over_sections.weight * F.col("site_rate")) / (F.col("n") + over_sections.weight)
    rate = F.least(F.greatest(rate, F.lit(1e-3)), F.lit(1 - 1e-3))
    shift = logit(rate) - float(np.log(over_sites.rate / (1 - over_sites.rate)))
    joined = sections.join(sites, F.col("site").eqNullSafe(F.col("_site")))
    return joined.select(F.col("site").alias("_site"), F.col("section").alias("_section"), rate.alias("_rate"), shift.alias("_shift"))


def judged_documents(
    docs: DataFrame, labels: DataFrame, site_column: str = "source", section_column: str = "lang",
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """The documents, their columns named by number, with `evidence`, `section_rate` (the share of good documents
    in their section) and `probability` of being good."""
    weights = train_quality(docs, labels, id_column=id_column, text_column=text_column)
    own = evidence(F.col(text_column), weights)
    judged = docs.select(F.col(site_column).alias("site"), F.col(section_column).alias("section"), (1 / (1 + F.exp(-own))).alias("p"))
    # Stored, so that Spark knows the size and sends the priors to the documents only if they are few.
    priors = staged(site_priors(judged), "site-priors")
    numbered = docs.toDF(*map(str, range(len(docs.columns))))
    site, section, text = (F.col(str(docs.columns.index(c))) for c in (site_column, section_column, text_column))
    same = site.eqNullSafe(F.col("_site")) & section.eqNullSafe(F.col("_section"))
    joined = numbered.withColumn("evidence", evidence(text, weights)).join(priors, same, "left")
    odds = F.col("evidence") + F.coalesce("_shift", F.lit(0.0))
    return joined.withColumnRenamed("_rate", "section_rate").withColumn("probability", 1 / (1 + F.exp(-odds)))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, id_column: str = "doc_id", **columns: str) -> DataFrame:
    """One row per document: its id, `evidence` (log-odds of the text alone), `section_rate`,
    `probability` and `keep`.

    Null and empty texts are judged like any other, by the model and their section. Repeated rows are
    scored each. Other columns are not read.
    """
    return judged_documents(docs, labels, id_column=id_column, **columns).select(
        F.col(str(docs.columns.index(id_column))).alias(id_column), "evidence", "section_rate", "probability",
        (F.col("probability") >= threshold).alias("keep"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, **columns: str) -> DataFrame:
    """The documents, with their own columns, that are probably good."""
    good = judged_documents(docs, labels, **columns).filter(F.col("probability") >= threshold)
    return good.select(*map(str, range(len(docs.columns)))).toDF(*docs.columns)
