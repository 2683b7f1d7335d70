"""Toxicity by a classifier chain.

One linear model per category, in a fixed order: each sees the text and the probabilities of the
categories before it. While training, those probabilities come from models fitted on other folds,
so a later model learns from predictions as uncertain as those it will get. Words and word stems
that separate the classes best are chosen over the labelled sample by a Spark aggregate.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import SMALL_SLICE_BYTES, owners, plain_words, split_words, text_slices

SAMPLE = 10_000  # labelled texts to train on, at most about so many
FEATURES = 160  # for each category
LEAST_TEXTS = 5  # a feature occurs in at least so many labelled texts
STEMS = (3, 4, 5)
FOLDS = 4
SHAPES = 3
PENALTY = 1.0


def _names(word: str) -> tuple[str, ...]:
    """A word stands for itself and for its first letters."""
    return (word, *(f"{word[:n]}*" for n in STEMS if len(word) > n)) if word else ()


def text_features(texts: pa.Array, vocabulary: list[str]) -> np.ndarray:
    """Per text: which vocabulary entries occur, and shares of capitals, signs and distinct words."""
    words, counts = split_words(texts)
    index, forms = plain_words(words)
    number = {name: i for i, name in enumerate(vocabulary)}
    own = np.full((len(forms) + 1, len(STEMS) + 1), -1)
    for i, form in enumerate(forms):
        for k, name in enumerate(_names(form)):
            own[i, k] = number.get(name, -1)
    owner = owners(counts)
    x = np.zeros((len(counts), len(vocabulary) + SHAPES), np.float64)
    for k in range(own.shape[1]):
        hit = own[index, k]
        x[owner[hit >= 0], hit[hit >= 0]] = 1
    distinct = words.dictionary_encode().dictionary.to_pylist()
    shape = np.array([(w.isupper() and len(w) > 1, not w[-1].isalnum()) for w in distinct] or np.empty((0, 2)), float)
    total = np.maximum(counts, 1)
    for k in range(2):
        x[:, len(vocabulary) + k] = np.bincount(owner, shape[index, k], len(counts)) / total
    pairs = np.unique(owner * (len(distinct) + 1) + index) // (len(distinct) + 1)
    x[:, -1] = np.bincount(pairs, minlength=len(counts)) / total
    return x


def fit_linear(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """L2-penalised logistic regression by Newton's method; the last weight is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([PENALTY] * (x.shape[1] - 1) + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def predict(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(x @ w[:-1] + w[-1])))


@dataclass
class Chain:
    categories: tuple[str, ...]
    vocabulary: list[str]
    weights: list[np.ndarray]
    threshold: float  # of the last category

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One column per category."""
        x = text_features(texts, self.vocabulary)
        for w in self.weights:
            x = np.column_stack([x, predict(x, w)])
        return x[:, -len(self.weights):]


def best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The threshold with the highest F1 score, in the middle of the gap that it lies in."""
    order = np.argsort(-p, kind="stable")
    p, hits = p[order], np.cumsum(y[order])
    last = np.append(p[1:] < p[:-1], True)
    score = np.where(last, 2 * hits / (np.arange(1, len(p) + 1) + max(1, y.sum())), -1)
    at = int(score.argmax())
    return float((p[at] + (p[at + 1] if at + 1 < len(p) else 0)) / 2)


def fit_chain(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...]) -> Chain | None:
    """Train on a sample of the labelled texts; None if the last category lacks one of its classes.

    The sample is about ``SAMPLE`` rows chosen by the hash of their id. Labels with a null id or
    category are left out; of repeated labels the highest counts.
    """
    known = labels.dropna(subset=["doc_id", *categories]).groupBy("doc_id").agg(*(F.max(c).cast("int").alias(c) for c in categories))
    share = int(min(1.0, SAMPLE / max(1, labels.count())) * 10 ** 12)
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(10 ** 12)) < share)
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").persist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        marked = {c: Counter() for c in categories}
        for batch in batches:
            for part in text_slices(batch, limit=SMALL_SLICE_BYTES):
                words, counts = split_words(part.column("text"))
                index, forms = plain_words(words)
                marks = [part.column(c).to_pylist() for c in categories]
                for i, own in enumerate(np.split(index, np.cumsum(counts)[:-1])):
                    names = {name for j in np.unique(own) for name in _names(forms[j])}
                    seen.update(names)
                    for c, mark in zip(categories, marks):
                        if mark[i]:
                            marked[c].update(names)
        names = list(seen)
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([s[n] for n in names], pa.int64()) for s in (seen, *marked.values()))],
                                         ["name", "texts", *(f"with_{i}" for i in range(len(categories)))])

    try:
        totals = sample.agg(F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in categories)).first()
        if not totals.n or not 0 < totals[categories[-1]] < totals.n:
            return None
        fields = "".join(f", with_{i} bigint" for i in range(len(categories)))
        names = sample.mapInArrow(count, f"name string, texts bigint{fields}").groupBy("name").agg(
            F.sum("texts").alias("texts"), *(F.sum(f"with_{i}").alias(f"with_{i}") for i in range(len(categories))))
        names = names.where(F.col("texts") >= LEAST_TEXTS).persist()
        vocabulary = []
        for i, c in enumerate(categories):
            apart = F.abs(F.col(f"with_{i}") - F.col("texts") * (totals[c] / totals.n)) / F.sqrt("texts")
            chosen = names.where(~F.col("name").isin(vocabulary)).orderBy(apart.desc(), "name").limit(FEATURES).collect()
            vocabulary += [r.name for r in chosen]
        names.unpersist()

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch, limit=SMALL_SLICE_BYTES):
                    rows = text_features(part.column("text"), vocabulary).astype(np.float32)
                    yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(part.column(c) for c in categories), pa.array([r.tobytes() for r in rows])],
                                                     ["doc_id", *categories, "x"])

        id_type = docs.schema["doc_id"].dataType.simpleString()
        kinds = "".join(f", {c} int" for c in categories)
        rows = sample.mapInArrow(measure, f"doc_id {id_type}{kinds}, x binary").orderBy("doc_id", "x").collect()
    finally:
        sample.unpersist()
    x = np.stack([np.frombuffer(bytes(r.x), np.float32) for r in rows]).astype(float)
    fold = np.arange(len(rows)) % min(FOLDS, len(rows))
    weights = []
    for c in categories:
        y = np.array([r[c] > 0 for r in rows], float)
        weights.append(fit_linear(x, y))
        out = np.zeros(len(rows))
        for f in range(fold.max() + 1):
            away = fold != f
            out[~away] = predict(x[~away], fit_linear(x[away], y[away])) if away.any() else predict(x, weights[-1])
        x = np.column_stack([x, out])
    return Chain(tuple(categories), vocabulary, weights, best_threshold(out, y))


def classify(docs: DataFrame, chain: Chain | None, categories: tuple[str, ...]) -> DataFrame:
    """``docs`` with a probability column per category (``<category>_probability``) and ``is_<last category>``.

    Every row is kept with all its columns; a null or empty text is judged as one without words.
    Without a chain (nothing to learn from) probabilities are null and no text is marked.
    """
    names = [f"{c}_probability" for c in categories]
    if chain is None:
        return docs.withColumns({**{n: F.lit(None).cast("double") for n in names}, f"is_{categories[-1]}": F.lit(False)})

    @F.pandas_udf(", ".join(f"{n} double" for n in names))
    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in texts:
            batch = pa.RecordBatch.from_arrays([pa.array(series, pa.string(), from_pandas=True)], ["text"])
            parts = [chain.probabilities(part.column("text")) for part in text_slices(batch, limit=SMALL_SLICE_BYTES)]
            yield pd.DataFrame(np.concatenate(parts) if parts else np.empty((0, len(names))), columns=names)

    out = docs.withColumn("_judged", judge("text"))
    return out.withColumns({n: F.col(f"_judged.{n}") for n in names}).withColumn(
        f"is_{categories[-1]}", F.col(f"_judged.{names[-1]}") >= chain.threshold).drop("_judged")
