"""Toxicity scores from two class-conditional Kneser-Ney models.

One character model learns the words of toxic documents, the other those of ordinary ones.
A word's evidence is the difference of its two log-likelihoods divided by its length.  Both
models interpolate their own counts of longer sequences with continuation counts pooled
over both classes, so a word that neither has seen is judged by the parts they know, and a
rare one is not taken for proof.  A document is judged by its strongest words and by its
mean, in a logistic regression fitted on rows the models have not counted.

The models count every labelled row that is neither held out nor set aside for the regression,
whose rows alone are bounded (``rows_per_class``).  Spark adds the counts up by sequence, and
different sequences of six bytes become rare as text grows, so the models' tables are broadcast.
Scoring reads every text whole, once, and shuffles nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.labelled import class_weights, held_out, learnable, logistic, logistic_fit, sample, with_text
from ledgerloom.llm.scratch import release_memory

ORDER = 6           # bytes in the longest sequence
POOLED = 2          # sequences up to this length are counted over both classes
DISCOUNT = 0.75
STRONGEST = 3       # words of a document that count by themselves
CACHED_WORDS = 200_000
BROADCAST_LABELS = 1_000_000  # labelled rows that are sent to every task; more are joined by a shuffle

# Bytes that separate words (ASCII other than letters and digits) become spaces.
_SEPARATORS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))


def words_of(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "replace").translate(_SEPARATORS).split()


def _codes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each word and the space that ends it: the last eight bytes as one
    integer (spaces before the word), and the index of the word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    pad = b" " * 8
    raw = np.frombuffer(pad + pad.join(words) + pad, np.uint8)
    grams = np.ndarray(len(raw) - 7, ">u8", raw, strides=(1,)).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), lengths + 1)
    first = np.concatenate([[0], np.cumsum(lengths + 8)[:-1]]) + 1
    within = np.arange(len(owner)) - np.repeat(np.cumsum(lengths + 1) - lengths - 1, lengths + 1)
    return grams[first[owner] + within], owner


def _last(codes: np.ndarray, n: int) -> np.ndarray:
    return codes & np.uint64((1 << (8 * n)) - 1)


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Rows of ``values`` at the wanted keys; zeros where a key is unknown."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return values[at] * (keys[at] == wanted)[:, None]


def sequence_counts(words: list[bytes], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The longest sequences in the words, sorted, and their occurrences by class.

    ``counts``: occurrences of each word by class (column 0 ordinary, 1 toxic).
    """
    codes, owner = _codes(words)
    keys, index = np.unique(_last(codes, ORDER), return_inverse=True)
    return keys, np.column_stack([np.bincount(index, counts[owner, c], len(keys)) for c in (0, 1)])


class KneserNeyPair:
    """Tables of both models: per order the sequence counts, and per context its total and
    the number of different bytes seen after it, one column for each class."""

    def __init__(self, keys: np.ndarray, table: np.ndarray):
        """The longest sequences, sorted, and their occurrences by class (column 0 ordinary, 1 toxic)."""
        self.grams, self.contexts = {}, {}
        for n in range(ORDER, 0, -1):
            if n < ORDER:  # continuation counts: how many different bytes precede the sequence
                longer, seen = self.grams[n + 1]
                keys = np.unique(_last(longer, n))
                table = np.zeros((len(keys), 2))
                np.add.at(table, np.searchsorted(keys, _last(longer, n)), seen > 0)
            if n <= POOLED:
                table[:] = table.sum(axis=1, keepdims=True)
            self.grams[n] = keys, table
            heads, index = np.unique(keys >> np.uint64(8), return_inverse=True)
            self.contexts[n] = heads, np.column_stack(
                [np.bincount(index, t, len(heads)) for t in (*table.T, *(table > 0).T.astype(float))])
        self.known: dict[bytes, float] = {}  # evidence of words met before; each Python worker fills its own

    def evidence(self, words: list[bytes]) -> np.ndarray:
        """Toxic minus ordinary log-likelihood of each word, divided by its length."""
        codes, owner = _codes(words)
        codes, where = np.unique(_last(codes, ORDER), return_inverse=True)  # words share most of their parts
        p = np.full((len(codes), 2), 1 / 256)
        for n in range(1, ORDER + 1):
            gram = _last(codes, n)
            seen = _find(*self.grams[n], gram)
            context = _find(*self.contexts[n], gram >> np.uint64(8))
            total, kinds = context[:, :2], context[:, 2:]
            p = np.where(total > 0, (np.maximum(seen - DISCOUNT, 0) + DISCOUNT * kinds * p) / np.maximum(total, 1), p)
        ratio = (np.log(p[:, 1]) - np.log(p[:, 0]))[where]
        return np.bincount(owner, ratio, len(words)) / np.bincount(owner, minlength=len(words))

    def features(self, texts: list[str]) -> np.ndarray:
        """Per text the evidence of its strongest words, then the mean; zeros where words are missing."""
        documents = [words_of(t) for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = list(set().union(*documents) - self.known.keys())
        for i in range(0, len(new), 50_000):
            part = new[i:i + 50_000]
            self.known.update(zip(part, self.evidence(part).tolist()))
        out = np.zeros((len(documents), STRONGEST + 1))
        for row, words in zip(out, documents):
            if words:
                e = np.fromiter(map(self.known.__getitem__, words), np.float64, len(words))
                top = np.sort(np.partition(e, -STRONGEST)[-STRONGEST:] if len(e) > STRONGEST else e)[::-1]
                row[:len(top)] = np.maximum(top, 0)
                row[-1] = e.mean()
        return out


def _count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences by class of the longest sequences in a task's texts, added up as far as memory is to hold them."""
    words = Counter(), Counter()

    def sums() -> pd.DataFrame:
        every = list(words[0].keys() | words[1].keys())
        keys, table = sequence_counts(every, np.array([[w[x] for w in words] for x in every], np.float64))
        for w in words:
            w.clear()
        return pd.DataFrame({"sequence": keys.astype(np.int64), "ordinary": table[:, 0].astype(np.int64), "toxic": table[:, 1].astype(np.int64)})

    for part in parts:
        for y, text in zip(part.y, part.text):
            words[y].update(words_of(text))
            if len(words[0]) + len(words[1]) > CACHED_WORDS:
                yield sums()
    if words[0] or words[1]:
        yield sums()
    release_memory()


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = 3000) -> tuple[Broadcast, np.ndarray] | None:
    """The two models and the weights of the document features; None if a class has no rows.

    Of a sample of ``rows_per_class`` rows of each class, half (by hash of the id) calibrate the
    weights.  The models count all other rows that may be learnt from.
    """
    known = learnable(labels, "toxic")
    share, rows = known.agg(F.avg("y"), F.count("y")).first()
    aside = sample(known, rows_per_class).where(F.xxhash64("doc_id", F.lit(1)) % 2 != 0)
    counted = with_text(docs, known.join(F.broadcast(aside.select("doc_id")), "doc_id", "left_anti"), rows <= BROADCAST_LABELS)
    found = (counted.select("y", "text").mapInPandas(_count, "sequence long, ordinary long, toxic long")
             .groupBy("sequence").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))).toArrow()
    keys, *table = (found[c].to_numpy() for c in ("sequence", "ordinary", "toxic"))
    if not all(t.any() for t in table):
        return None
    order = np.argsort(keys)
    shared = docs.sparkSession.sparkContext.broadcast(
        KneserNeyPair(keys[order].astype(np.uint64), np.column_stack(table)[order].astype(np.float64)))

    def describe(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            x = shared.value.features(part.text)
            yield pd.DataFrame({"x": list(x), "y": part.y.astype("int32")})

    held = with_text(docs, aside, small=True).mapInPandas(describe, "x array<double>, y int").toPandas()
    if held.y.nunique() < 2:
        return None
    y = held.y.to_numpy()
    return shared, logistic_fit(np.stack(held.x), y, class_weights(y, float(share)))


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, rows_per_class: int = 3000) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic`` (the score reaches ``threshold``).

    A NULL text is scored like an empty one.  Without labelled rows of both classes nothing
    can be learnt and every score is 0.  Columns of ``docs`` named like the two new ones are
    replaced; all others, and repeated rows, are kept as they are.
    """
    fitted = fit_toxicity(docs, labels, rows_per_class)
    if fitted is None:
        scored = docs.withColumn("toxicity", F.lit(0.0))
    else:
        shared, weights = fitted

        @F.pandas_udf("double")
        def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = shared.value
            for part in parts:
                found = []
                for i in range(0, len(part), 500):  # words of a few documents at a time
                    x = model.features([t or "" for t in part.iloc[i:i + 500]])
                    found.append(logistic(x @ weights[:-1] + weights[-1]))
                yield pd.Series(np.concatenate(found) if found else np.zeros(0))
                release_memory()

        scored = docs.withColumn("toxicity", score("text"))
    return scored.withColumn("toxic", F.col("toxicity") >= threshold)


def toxicity_scores(spark, source_dir: str) -> DataFrame:
    """Every document's toxicity score and the decision at 0.5."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return score_toxicity(docs, labels, threshold=0.5).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        F.col("toxic").cast("int").alias("predicted"))
