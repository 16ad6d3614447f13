"""Packing tokenised documents into sequences by a grouping genetic algorithm.

Documents are tokenised once; only those longer than a sequence are cut.  Full pieces are
sequences by themselves.  The others go to islands, groups of a few thousand pieces, where packings
evolve: crossover injects whole well-filled bins of one packing into another, drops the bins
that now hold a piece twice, and puts displaced pieces back by best fit.

After each epoch full bins are final.  Bins with room left migrate whole to new, fewer islands,
where they compete as one packing of the next population, until one island is left.  Where hardly
any bin can be filled up, those too full for every waiting piece are final as well; if short pieces still
keep nearly all open, only the emptier ones migrate, as those are what merging can save.  So
all islands together waste about as little as a single one would, and no task ever holds more than about an island.
"""

from __future__ import annotations

import base64
import os
import random
import re
import struct
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.scratch import release_memory, stored

SEQUENCE = 1024         # tokens
END_OF_DOCUMENT = 2
ISLAND = 4096           # pieces that evolve together
POPULATION = 4
GENERATIONS = 10
CACHED_WORDS = 400_000

# How the vocabulary's tokenizer splits text before it merges bytes, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit integers, by a byte-level BPE vocabulary.

    Such a tokenizer never joins what a single space separates, so a text is encoded word by
    word (with the space before it) and the ids of words met before are looked up.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
        self.sizes = np.zeros(len(ranks) + 1, np.int64)  # bytes of text behind each id
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.sizes[-1] = len(SPECIAL)
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        ids = self.encoding.encode(text, allowed_special="all") if SPECIAL in text else self.encoding.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, words: list[str]) -> None:
        """Encode new words as one text and cut the ids where the words end."""
        ids = self._encode("".join([" " + w for w in words]))
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        cuts = 4 * (np.searchsorted(np.cumsum(self.sizes[np.frombuffer(ids, "<u4")]), ends) + 1)
        self.known.update((w, ids[a:b]) for w, a, b in zip(words, [0, *cuts.tolist()], cuts.tolist()))

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        parts = [t.split(" ") for t in texts]
        new = set().union(*[p[1:] for p in parts]) - self.known.keys()
        if loose := {w for w in new if not w or w[0].isspace() or w[-1].isspace()}:
            # White space next to a space belongs to it: split those texts between words only.
            parts = [p if loose.isdisjoint(p) else _BETWEEN_WORDS.split(t) for t, p in zip(texts, parts)]
            new = set().union(*[p[1:] for p in parts]) - self.known.keys()
        last = {w for w in new if not w or w[-1].isspace()} if loose else set()  # only a text's last part can end in white space
        self._learn(list(new - last))
        self.known.update((w, self._encode(" " + w)) for w in last)
        out = [self._encode(p[0]) + b"".join(map(self.known.__getitem__, p[1:])) for p in parts]
        for w in loose | last:
            self.known.pop(w, None)
        return out


def tokenised_pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, end: int = END_OF_DOCUMENT, ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, serial[, ids]): documents as token ids with ``end`` after
    them; longer ones in pieces of ``sequence`` tokens, of which the first may be shorter.

    ``serial`` is unique.  With ``ids`` the token ids come along, as little-endian 32-bit integers.
    """
    close = np.array([end], "<u4").tobytes()

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Python workers live on from one stage to the next: the words met must not, or later stages lack that memory.
        encoder, serial = WordEncoder(tokenizer), TaskContext.get().partitionId() << 36
        for part in parts:
            for i in range(0, len(part), 200):
                rows = []
                some = part.iloc[i:i + 200]
                for doc_id, tokens in zip(some.doc_id.astype(object), encoder.encode([t or "" for t in some.text])):
                    tokens += close
                    n = len(tokens) // 4
                    edges = [0, *range(n % sequence or sequence, n + 1, sequence)]
                    for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                        own = tokens[4 * a:4 * b]
                        rows.append((None if pd.isna(doc_id) else int(doc_id), piece, a, b - a, zlib.crc32(own), serial, *[own] * ids))
                        serial += 1
                frame = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "serial", *["ids"] * ids])
                yield frame.astype({"doc_id": "Int64"})
        del encoder
        release_memory()

    return docs.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, serial long" + ", ids binary" * ids)


class Packing:
    """Bins of piece lengths.  Pieces of one length are interchangeable."""

    def __init__(self, capacity: int, bins: list[list[int]]):
        self.capacity, self.bins = capacity, bins

    def add_best_fit(self, lengths: list[int]) -> Packing:
        """Put each length into the fullest bin that has room for it, or a new one."""
        room: list[list[list[int]]] = [[] for _ in range(self.capacity + 1)]
        open_rooms = 0  # bit r is set if a bin has r tokens of room
        for b in self.bins:
            r = self.capacity - sum(b)
            room[r].append(b)
            open_rooms |= 1 << r
        for n in lengths:
            if fitting := open_rooms >> n:
                r = n + (fitting & -fitting).bit_length() - 1
                b = room[r].pop()
                if not room[r]:
                    open_rooms ^= 1 << r
            else:
                r, b = self.capacity, []
                self.bins.append(b)
            b.append(n)
            room[r - n].append(b)
            open_rooms |= 1 << (r - n)
        return self

    def fitness(self) -> tuple[int, float]:
        """Fewer bins first, then bins as unevenly filled as possible: that leaves room to be used."""
        return -len(self.bins), sum(sum(b) ** 2 for b in self.bins)

    def crossed_with(self, other: Packing, draw: random.Random) -> Packing:
        """This packing with some of the other's well-filled bins."""
        best = sorted(other.bins, key=sum, reverse=True)[:max(1, len(other.bins) // 2)]
        injected = [list(b) for b in best if draw.random() < 0.5] or [list(best[0])]
        twice = Counter(n for b in injected for n in b)
        kept, displaced = [], []
        for b in self.bins:
            if any(twice[n] for n in b):
                for n in b:
                    if twice[n]:
                        twice[n] -= 1
                    else:
                        displaced.append(n)
            else:
                kept.append(list(b))
        return Packing(self.capacity, injected + kept).add_best_fit(sorted(displaced, reverse=True))


def evolve(lengths: list[int], capacity: int, migrated: list[list[int]], seed: int) -> list[list[int]]:
    """Bins for these lengths; ``migrated`` is a packing of them from earlier islands, or empty."""
    draw, least = random.Random(seed), -(-sum(lengths) // capacity)
    population = [Packing(capacity, []).add_best_fit(sorted(lengths, reverse=True))]
    if migrated:
        population.append(Packing(capacity, migrated))
    best = max(population, key=Packing.fitness)
    if len(best.bins) > least:
        while len(population) < POPULATION:  # nearly descending orders
            population.append(Packing(capacity, []).add_best_fit(sorted(lengths, key=lambda n: -n * draw.uniform(0.8, 1))))
        for _ in range(GENERATIONS):
            mother, father = draw.sample(population, 2)
            population.append(mother.crossed_with(father, draw))
            population.remove(min(population, key=Packing.fitness))
            best = max(population, key=Packing.fitness)
            if len(best.bins) == least:
                break
    return best.bins


def fullest_to_migrate(levels: list[tuple[int, int, int]], sequence: int) -> int:
    """How full a bin may be to migrate; 0 if none has to.

    ``levels``: for each number of tokens that bins hold, that number, their pieces and the shortest of these.
    """
    def left() -> int:
        return sum(pieces for _, pieces, _ in levels)

    before, levels = sum(pieces for _, pieces, _ in levels), sorted(x for x in levels if x[0] < sequence)
    if left() > 0.9 * before:
        while levels and sequence - levels[-1][0] < min(shortest for *_, shortest in levels):
            levels.pop()
    if left() > 0.9 * before:
        # Two bins that are at most half full always fit together, so those go on in any case.
        while levels and 2 * levels[-1][0] > sequence and 2 * left() > before:
            levels.pop()
    return levels[-1][0] if levels else 0


def pack_pieces(pieces: DataFrame, sequence: int = SEQUENCE, island: int = ISLAND) -> DataFrame:
    """``pieces`` (serial, length and any other columns) with ``sequence_id`` and ``offset``, the
    place of each piece in its sequence, without gaps."""
    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        before = [g.length.tolist() for _, g in rows.groupby("sequence_id")] if rows.sequence_id.duplicated().any() else []
        bins = evolve(rows.length.tolist(), sequence, before, seed=len(rows))
        waiting: dict[int, list[int]] = {}
        for at, n in enumerate(rows.length.tolist()):
            waiting.setdefault(n, []).append(at)
        order = np.array([waiting[n].pop() for b in bins for n in b])
        sizes = np.array([len(b) for b in bins])
        rows = rows.iloc[order].reset_index(drop=True)
        owner = np.repeat(np.arange(len(bins)), sizes)
        rows["sequence_id"] = rows.groupby(owner).serial.transform("min")
        rows["offset"] = rows.groupby(owner).length.cumsum() - rows.length
        rows["_filled"] = rows.groupby(owner).length.transform("sum")
        return rows

    pieces = pieces.withColumns({"sequence_id": F.col("serial"), "offset": F.lit(0).cast("long"), "_filled": F.col("length")})
    done, waiting = [pieces.where(F.col("length") >= sequence)], pieces.where(F.col("length") < sequence)
    left = waiting.count()
    islands = -(-left // island)
    while left:
        # Sequences move as a whole: which island they meet on changes with the number of islands.
        packed = stored(waiting.withColumn("_island", F.pmod(F.xxhash64("sequence_id", F.lit(islands)), F.lit(islands)))
                        .groupBy("_island").applyInPandas(lambda rows: settle(rows.drop(columns="_island")), pieces.schema), "packed")
        if islands == 1:
            done.append(packed)
            break
        levels = [tuple(r) for r in packed.groupBy("_filled").agg(F.count("length"), F.min("length")).collect()]
        most = fullest_to_migrate(levels, sequence)
        done.append(packed.where(F.col("_filled") > most))
        waiting = packed.where(F.col("_filled") <= most)
        before, left = left, sum(pieces for filled, pieces, _ in levels if filled <= most)
        # Islands smaller than a sequence may fill none: they still have to become fewer.
        islands = -(-left // island) if left <= 0.9 * before else islands // 2
    return reduce(DataFrame.unionByName, done).drop("_filled")


def pack_documents(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, end: int = END_OF_DOCUMENT, ids: bool = False) -> DataFrame:
    """All documents as pieces placed in as few sequences of ``sequence`` tokens as possible.

    A NULL or empty text is a document of one token, ``end``.  Rows that share a doc_id, or have
    none, are packed each by itself.  Columns of ``docs`` other than doc_id and text are not used.
    """
    return pack_pieces(stored(tokenised_pieces(docs, tokenizer, sequence, end, ids), "pieces"), sequence).drop("serial")


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark, source_dir: str) -> DataFrame:
    """Every document's place in the packed training sequences."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return pack_documents(docs, default_tokenizer()).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
