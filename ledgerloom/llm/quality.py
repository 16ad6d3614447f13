"""Quality scores from a byte-level convolutional network, written in numpy.

The network reads UTF-8 bytes, and for each byte how far back the same four bytes last
occurred (repetition is what spoils many bad texts).  Learned filters slide over overlapping
chunks that together cover the whole document; each filter keeps its strongest response
anywhere and its mean response, and one logistic unit combines them into a probability.
A filter is a table of weights per position and symbol, so a convolution is a sum of table
look-ups.

The network is trained on the whole texts of a bounded sample (``rows_per_class`` documents), chunk by
chunk as in scoring, and broadcast, under a hundred kilobytes.  Scoring is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.labelled import class_weights, held_out, logistic, training_sample

WIDTH = 4           # bytes a filter sees at once
FILTERS = 8
CHUNK = 1 << 13     # bytes convolved at a time; chunks overlap by a filter's width
DISTANCES = 16      # classes of the distance to the previous occurrence, by powers of two


def _distances(data: np.ndarray) -> np.ndarray:
    """For each byte the power of two of the distance to the last place with the same four
    bytes; 0 where there is none."""
    out = np.zeros(len(data), np.uint8)
    if len(data) < 5:
        return out
    grams = np.ndarray(len(data) - 3, "<u4", np.ascontiguousarray(data), strides=(1,))
    key = ((grams * np.uint32(2654435761)) >> np.uint32(16)).astype(np.uint16)
    order = np.argsort(key, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    gap = (order[1:] - order[:-1])[same]
    out[order[1:][same]] = np.minimum(np.frexp(gap.astype(np.float32))[1], DISTANCES - 1)
    return out


class ByteNetwork:
    """Parameters: filter tables for bytes and for distances, and the logistic unit."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.of_byte = draw.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.of_distance = draw.normal(0, 0.1, (DISTANCES, FILTERS)).astype(np.float32)
        self.combine = draw.normal(0, 0.1, 2 * FILTERS).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.of_byte, self.of_distance, self.combine, self.bias]

    def respond(self, data: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Filter responses at every position of a chunk."""
        n = len(data) - WIDTH + 1
        at = data.astype(np.intp)
        out = self.of_distance.take(distance[:n], axis=0)
        for j in range(WIDTH):
            out += self.of_byte[j].take(at[j:j + n], axis=0)
        return np.maximum(out, 0, out=out)

    def responses(self, data: np.ndarray, distance: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Filter responses at every position of a text, by chunks, each with its first position."""
        for i in range(0, len(data) - WIDTH + 1, CHUNK):
            yield i, self.respond(data[i:i + CHUNK + WIDTH - 1], distance[i:i + CHUNK + WIDTH - 1])

    def score(self, text: str) -> float:
        """Probability of class 1 for a whole text; a text shorter than a filter is padded with spaces."""
        data = np.frombuffer(text.encode("utf-8", "replace").ljust(WIDTH), np.uint8)
        distance = _distances(data)
        most, total, n = np.zeros(FILTERS, np.float32), np.zeros(FILTERS), len(data) - WIDTH + 1
        for _, r in self.responses(data, distance):
            most = np.maximum(most, _strongest(r))
            total += np.ones(len(r), np.float32) @ r
        return float(logistic(np.concatenate([most, total / n]) @ self.combine + self.bias[0]))


def _strongest(responses: np.ndarray) -> np.ndarray:
    """Column maxima, by folding the rows onto each other."""
    while len(responses) > 32:
        half = (len(responses) + 1) // 2
        responses = np.maximum(responses[:half], responses[-half:])
    return responses.max(axis=0)


def train_network(texts: list[str], y: np.ndarray, share: float, steps: int = 320, batch: int = 32, rate: float = 0.01) -> ByteNetwork:
    """Fit by Adam on class-weighted log loss; the pooled maximum passes its gradient to one position.
    A small sample is gone through more often, for the same number of steps."""
    net, draw = ByteNetwork(), np.random.default_rng(11)
    inputs = [np.frombuffer(t.encode("utf-8", "replace").ljust(WIDTH), np.uint8) for t in texts]
    inputs = [(d, _distances(d)) for d in inputs]
    weight = class_weights(y, share)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    step = 0
    for _ in range(-(-steps * batch // len(inputs))):
        order = draw.permutation(len(inputs))
        for start in range(0, len(order), batch):
            grads = [np.zeros_like(p) for p in net.parameters()]
            for i in order[start:start + batch]:
                data, distance = inputs[i]
                most, top = np.full(FILTERS, -1, np.float32), np.zeros(FILTERS, np.intp)
                total, n = np.zeros(FILTERS), len(data) - WIDTH + 1
                for first, r in net.responses(data, distance):
                    at = r.argmax(axis=0)
                    peak = r[at, range(FILTERS)]
                    top = np.where(peak > most, first + at, top)
                    most = np.maximum(most, peak)
                    total += r.sum(axis=0)
                pooled = np.concatenate([most, (total / n).astype(np.float32)])
                slope = np.float32(weight[i] * (logistic(pooled @ net.combine + net.bias[0]) - y[i]) / batch)
                grads[2] += slope * pooled
                grads[3] += slope
                for first, r in [(first, r)] if n <= CHUNK else net.responses(data, distance):
                    back = (r > 0) * (slope * net.combine[FILTERS:] / n)
                    own = np.flatnonzero((top >= first) & (top < first + len(r)))
                    back[top[own] - first, own] += ((most > 0) * slope * net.combine[:FILTERS])[own]
                    for j in range(WIDTH):
                        _add_rows(grads[0][j], data[first + j:first + j + len(r)], back)
                    _add_rows(grads[1], distance[first:first + len(r)], back)
            step += 1
            for p, g, (m, v) in zip(net.parameters(), grads, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def _add_rows(table: np.ndarray, index: np.ndarray, rows: np.ndarray) -> None:
    """Add each row to the table row its index names."""
    order = np.argsort(index, kind="stable")
    ranked = index[order]
    starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    table[ranked[starts]] += np.add.reduceat(rows[order], starts, axis=0)


def fit_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = 1000) -> ByteNetwork | None:
    """The network trained on the labelled sample; None if a class has no rows."""
    rows, share = training_sample(docs, labels, "quality", rows_per_class)
    sample = rows.toPandas().sort_values(["doc_id", "text"])
    if sample.y.nunique() < 2:
        return None
    return train_network(sample.text.tolist(), sample.y.to_numpy(), share)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, rows_per_class: int = 1000) -> DataFrame:
    """``docs`` with ``quality`` (0 to 1) and ``good`` (the score reaches ``threshold``).

    A NULL text is scored like an empty one.  Without labelled rows of both classes nothing
    can be learnt and every score is 0.  Columns of ``docs`` named like the two new ones are
    replaced; all others, and repeated rows, are kept as they are.
    """
    network = fit_quality(docs, labels, rows_per_class)
    if network is None:
        scored = docs.withColumn("quality", F.lit(0.0))
    else:
        shared = docs.sparkSession.sparkContext.broadcast(network)

        @F.pandas_udf("double")
        def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for part in parts:
                yield pd.Series([shared.value.score(t or "") for t in part], dtype="float64")

        scored = docs.withColumn("quality", score("text"))
    return scored.withColumn("good", F.col("quality") >= threshold)


def quality_scores(spark, source_dir: str) -> DataFrame:
    """Every document's quality score and the decision at 0.3."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return score_quality(docs, labels, threshold=0.3).select(
        "doc_id", held_out().alias("held_out"), F.col("quality").alias("score"),
        F.col("good").cast("int").alias("predicted"))
