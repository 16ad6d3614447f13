"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint has 64 bits; each is the majority vote of that bit over the hashes of all word
shingles.  Documents link when their fingerprints differ in at most ``max_bits`` bits, and
linked documents form groups.

Only distinct fingerprints are compared, so exact copies cost nothing.  Two fingerprints
within ``max_bits`` bits agree on all but ``max_bits`` of a few blocks of bits: Spark brings
those that agree on such a choice of blocks together, for every choice, and every link is
found in at least one of them.  There they are sorted by Gray rank and indexed as a tree whose upper
nodes hold the bits all fingerprints below share.  A search adds up the differences on
its way down, drops a node once they exceed the limit, and takes a node whole when no
fingerprint below can exceed it, so a dense group yields a spanning set of links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.scratch import release_memory, stored

BITS = 64
SEED = 42
FANOUT = 8          # fingerprints or nodes below one node of the index

_LOWER = bytes(range(256)).lower()
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority bits of the XXH64 hashes of all word shingles, repeats included.  Fewer words
    than a shingle are hashed as one; no words give 0."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    starts = np.r_[0, ends[:len(last) - 1] + 1]
    hashes = [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist())]
    return majority_bits(np.array(hashes, np.uint64))


def majority_bits(hashes: np.ndarray) -> int:
    """Bits set in more than half of the hashes."""
    counts = np.zeros(BITS, np.int64)
    starts = np.arange(0, len(hashes), 255)  # a byte-wide counter holds 255 votes
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, starts)
        counts[bit::8] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(sum(1 << i for i in np.flatnonzero(2 * counts > len(hashes)).tolist()))


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with ``fingerprint`` (the 64 bits as a signed long)."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", of("text"))


class GrayIndex:
    """Fingerprints in Gray order below nodes of shared bits.

    ``levels[0]`` describes the fingerprints themselves; a node of a higher level covers
    ``FANOUT`` neighbours of the level below.  A node keeps the bits in which all it covers agree
    (``mask``, ``pattern``); what its parent has already compared is left out of ``mask``.
    """

    def __init__(self, values: np.ndarray):
        rank = values.copy()
        for shift in (1, 2, 4, 8, 16, 32):
            rank ^= rank >> np.uint64(shift)
        self.values = values[np.argsort(rank, kind="stable")]
        fixed, self.levels = np.full(len(values), ~np.uint64(0)), []
        pattern = self.values
        while True:
            self.levels.append([fixed, pattern, BITS - np.bitwise_count(fixed).astype(np.int64)])
            if len(pattern) == 1:
                break
            starts = np.arange(0, len(pattern), FANOUT)
            low, high = np.bitwise_and.reduceat(pattern, starts), np.bitwise_or.reduceat(pattern, starts)
            fixed = np.bitwise_and.reduceat(fixed, starts) & ~(low ^ high)
            pattern = low & fixed
        for below, above in zip(self.levels, self.levels[1:]):
            below[0] = below[0] & ~np.repeat(above[0], FANOUT)[:len(below[0])]

    def links(self, queries: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, neighbour) positions.  Every pair within ``most`` bits is connected by the links:
        directly, or through the first fingerprint of a node whose members are all that close."""
        top = len(self.levels) - 1
        query, node, spent = queries, np.zeros(len(queries), np.int64), np.zeros(len(queries), np.int64)
        found = []
        for level in range(top, -1, -1):
            mask, pattern, free = self.levels[level]
            spent = spent + np.bitwise_count((self.values[query] ^ pattern[node]) & mask[node])
            near = spent <= most
            query, node, spent = query[near], node[near], spent[near]
            whole = spent + free[node] <= most
            found.append((query[whole], node[whole] * FANOUT ** level))
            query, node, spent = query[~whole], node[~whole], spent[~whole]
            if level:
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                query, spent = np.repeat(query, FANOUT), np.repeat(spent, FANOUT)
                there = node < len(self.levels[level - 1][1])
                query, node, spent = query[there], node[there], spent[there]
        return tuple(np.concatenate(side) for side in zip(*found))


def _roots(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of n items the smallest item linked with it, directly or not."""
    root = np.arange(n)
    for a, b in links:
        while len(a):
            a, b = root[a], root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    return root


def group_links(values: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (fingerprint, root) that connect every pair of distinct ``values`` within ``most`` bits."""
    index = GrayIndex(values)
    blocks = (np.arange(i, min(i + 2048, len(values))) for i in range(0, len(values), 2048))
    root = _roots(len(values), (index.links(block, most) for block in blocks))
    linked = root != np.arange(len(values))
    return index.values[linked], index.values[root[linked]]


def _block_masks(most: int) -> list[int]:
    """Bit masks such that fingerprints within ``most`` bits agree on at least one of them."""
    blocks = most + 4
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(parts, blocks - most)]


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all those within ``max_bits`` bits."""
    masks = _block_masks(max_bits)
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keyed = distinct.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("mask", "bits"))

    def link(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sorted rows; those that share mask and bits are neighbours, a group may span batches."""
        release_memory()
        held = None
        for part in _with_end(parts):
            rows = part if held is None else (held if part is None else pd.concat([held, part], ignore_index=True))
            if rows is None or not len(rows):
                continue
            mask, bits, prints = (rows[c].to_numpy() for c in ("mask", "bits", "fingerprint"))
            starts = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (bits[1:] != bits[:-1])])
            ends = np.r_[starts[1:], len(rows)]
            if part is not None:  # the last group may go on
                held, starts, ends = rows.iloc[starts[-1]:], starts[:-1], ends[:-1]
            several = ends - starts > 1
            found = [group_links(prints[a:b].view(np.uint64), max_bits) for a, b in zip(starts[several], ends[several])]
            if found:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
                yield pd.DataFrame({"a": a, "b": b})

    return (keyed.repartition("mask", "bits").sortWithinPartitions("mask", "bits")
            .mapInPandas(link, "a long, b long").distinct())


def _with_end(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from parts
    yield None


def connected(links: DataFrame) -> DataFrame:
    """(node, root): every linked node with the smallest node connected to it.

    Alternates two steps until nothing changes: all larger neighbours of a node are linked to
    its smallest neighbour, then all smaller ones are.  Links stay as many as they were or
    get fewer, and a node with very many links is only ever reduced to a minimum.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        links = stored(smaller.where("a <> b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id, text_digest, group): every row of ``docs`` with its
    group of near duplicates.  ``component_id`` is the smallest doc_id of the group, ``group`` its
    smallest fingerprint, ``text_digest`` tells rows that share a doc_id apart.

    NULL, empty and wordless texts have fingerprint 0 and link like any other.  A NULL doc_id
    never names a group; a group without any id has a NULL ``component_id``.
    """
    rows = stored(fingerprints(docs.select("doc_id", "text"), shingle)
                  .select("doc_id", "fingerprint", F.md5(F.coalesce("text", F.lit(""))).alias("text_digest")), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    roots = connected(fingerprint_links(distinct.select("fingerprint"), max_bits))
    of = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("group"))
    least = of.groupBy("group").agg(F.min("least_id").alias("component_id"))
    return rows.join(of.drop("least_id").join(least, "group"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id", "text_digest", "group")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of each group of near duplicates, with all its columns: that of the smallest doc_id
    (rows without one come last), and of rows sharing it the one with the smallest text digest."""
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_digest")
    kept = simhash_groups(docs, shingle, max_bits).groupBy("group").agg(F.min(order).alias("_kept"))
    row = lambda doc_id, digest: F.concat_ws(":", doc_id, digest)
    kept = kept.select(row(F.col("_kept.doc_id"), F.col("_kept.text_digest")).alias("_row"))
    marked = docs.withColumn("_row", row(F.col("doc_id"), F.md5(F.coalesce("text", F.lit("")))))
    return marked.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def near_duplicate_groups(spark, source_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document of its near-duplicate group."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return simhash_groups(docs, shingle=3, max_bits=2).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
