"""Passages of test questions and answers in training text, found in one scan.

Items and documents are normalised alike: A-Z in lower case, every run of other ASCII than
letters and digits a single space.  All windows of ``window`` consecutive item words go into
one Aho-Corasick automaton, which reads each document once whatever the number of windows.
Hits are mapped back to words and to character offsets of the original text.

The automaton is built on the driver and broadcast.  Test sets are kept by hand and do not
grow with the corpus; one whose windows have more than ``scan_characters`` characters is
worked off in several scans, so the automaton's size has a bound and no window is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
SCAN_CHARACTERS = 5_000_000     # of the windows in one automaton, which takes about 40 bytes for each; more windows take another scan

# Word bytes stay (A-Z as a-z), all others become spaces.  Same length, so offsets hold.
_NORMAL = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()

HITS = "array<struct<first:int,last:int,item:string>>"


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).split()


def _spaced(words: list[bytes]) -> str:
    """Words with a space around each; one character stands for one byte of UTF-8."""
    return f" {b' '.join(words).decode('latin-1')} "


def item_windows(text: str | None, window: int = WINDOW) -> list[str]:
    """Windows of an item, each with a space on both sides.  A shorter item is one window."""
    words = _words(text)
    return [_spaced(words[i:i + window]) for i in range(max(1, len(words) - window + 1))] if words else []


def _word_offsets(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in characters of the original text."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    inside = np.frombuffer(raw.tobytes().translate(_NORMAL), np.uint8) != 0x20
    edges = np.flatnonzero(np.diff(np.r_[False, inside, False]))
    characters = np.r_[0, np.cumsum((raw & 0xC0) != 0x80)]
    return characters[edges[::2]], characters[edges[1::2]]


def _merged(first: np.ndarray, last: np.ndarray) -> list[tuple[int, int]]:
    """Union of word ranges (both ends included), adjacent ones joined."""
    runs: list[list[int]] = []
    for a, b in sorted(zip(first.tolist(), last.tolist())):
        if runs and a <= runs[-1][1] + 1:
            runs[-1][1] = max(runs[-1][1], b)
        else:
            runs.append([a, b])
    return [(a, b) for a, b in runs]


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, scan_characters: int = SCAN_CHARACTERS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside any occurring window), ``hit_items``
    (sorted ids of the items whose windows occur) and ``hit_spans`` (character offsets of the
    hit passages in the original text).

    A NULL or wordless text has no words and no hits, a NULL item text no windows.  An item
    without an id marks words but is not listed.  Repeated items and repeated documents count
    each by itself.  Columns of ``docs`` named like the new ones are replaced.
    """
    def windows(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = [(w, i) for i, t in zip(part.item_id, part.text) for w in item_windows(t, window)]
            yield pd.DataFrame(rows, columns=["window", "item"])

    named = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    listed = (named.mapInPandas(windows, "window string, item string")
              .groupBy("window").agg(F.collect_set("item").alias("items")))
    new = ["n_words", "n_hit", "hit_items", "hit_spans"]
    found = docs.drop(*new).withColumn("_hits", F.array().cast(HITS))
    block: dict[str, list[str]] = {}
    size = 0
    for row in listed.toLocalIterator():
        block[row.window] = list(row["items"])
        size += len(row.window)
        if size >= scan_characters:
            found, block, size = _scanned(found, block), {}, 0
    # The last automaton is searched where the hits are added up: one Python step, so one worker for each task.
    last = _automaton(docs, block)

    @F.pandas_udf("n_words long, n_hit long, hit_items array<string>, hit_spans array<struct<start:int,end:int>>")
    def summary(texts: pd.Series, hits: pd.Series) -> pd.DataFrame:
        rows = []
        for text, before in zip(texts, hits):
            n_words, spans, runs = len(_words(text)), [], []
            if found := [*before, *_occurrences(last, text)]:
                runs = _merged(np.array([h["first"] for h in found]), np.array([h["last"] for h in found]))
                start, end = _word_offsets(text)
                spans = [{"start": int(start[a]), "end": int(end[b])} for a, b in runs]
            rows.append((n_words, sum(b - a + 1 for a, b in runs), sorted({h["item"] for h in found if h["item"] is not None}), spans))
        return pd.DataFrame(rows, columns=new)

    return found.withColumn("_found", summary("text", "_hits")).select(*[c for c in found.columns if c != "_hits"], "_found.*")


def _automaton(docs: DataFrame, windows: dict[str, list[str]]) -> Broadcast | None:
    """One automaton over these windows, sent to all executors; None if there are none."""
    automaton = ahocorasick.Automaton()
    for w, items in windows.items():
        automaton.add_word(w, (len(w), w.count(" ") - 1, items))
    automaton.make_automaton()
    return docs.sparkSession.sparkContext.broadcast(automaton) if windows else None


def _occurrences(automaton: Broadcast | None, text: str | None) -> list[dict]:
    """Word ranges of the windows that occur in a text, one for each of their items."""
    if automaton is None:
        return []
    normal, hits, ends = _spaced(_words(text)), [], None
    for end, (_, size, items) in automaton.value.iter(normal):
        if ends is None:
            ends = np.cumsum(np.frombuffer(normal.encode("latin-1"), np.uint8) == 0x20)
        last = int(ends[end]) - 2
        hits += [{"first": last - size + 1, "last": last, "item": i} for i in items or [None]]
    return hits


def _scanned(docs: DataFrame, windows: dict[str, list[str]]) -> DataFrame:
    """Add to ``_hits`` the occurrences of these windows."""
    automaton = _automaton(docs, windows)

    @F.pandas_udf(HITS)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([_occurrences(automaton, text) for text in texts])

    return docs.withColumn("_hits", F.concat("_hits", scan("text")))


def contaminated(one_in: int = 20) -> Column:
    """True where at least one word, and one in ``one_in`` words, is hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))


def benchmark_contamination(spark, source_dir: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and in which items'."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return find_benchmark_passages(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))
