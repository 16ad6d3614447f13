"""Alignment of the token sequences that two tokenizers make of the same text.

Both sequences are cut into groups wherever tokens of both end at the same byte.  Within a group, tokens
that share bytes are linked, and links are counted over the whole corpus by pair of ids: that tells which token
of one vocabulary stands for a token of the other.

Neither tokenizer joins what a single space separates, so such a place always ends a group, and words
are aligned once however often they occur.  For very long texts this gives an associative fragment: any
byte range, wherever it is cut, is an open prefix (up to its first such place), the closed groups after it, and an open suffix.
Adjacent fragments compose, what one leaves open being closed by the other, in any
order of composition.  So Spark aligns ranges of one text in many tasks and reduces them as a tree.

Documents are kept in blocks.  A block sends each id pair once with its count, and gets back the corpus-wide counts of just those pairs.
"""

from __future__ import annotations

import base64
import hashlib
import os
import pickle
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.packing import SPLIT
from ledgerloom.llm.scratch import release_memory, stored

BLOCK_BYTES = 2 << 20       # text of the documents in a block, about
RANGE_BYTES = 64 << 10      # longer texts are aligned in ranges of this many bytes
FAN_IN = 8                  # fragments that one step of the reduction composes
CACHED_WORDS = 100_000
LEARNT_WORDS = 20_000       # words that are aligned at a time
SECOND = 32                 # bits for the second tokenizer's id in a pair

_ARROW = pa.schema({"block": pa.int64(), "pairs": pa.list_(pa.int64()), "counts": pa.list_(pa.int64()), "docs": pa.binary()})
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_CLOSED = re.compile(rb"(?<=[!-~]) (?=[!-~])")  # some of these places, recognisable from the bytes next to them


@dataclass
class Aligned:
    """Closed groups.  ``groups`` lists them as ``a1,a2|b1``; ``pairs`` are the links' id pairs with their numbers."""

    n_first: int = 0
    n_second: int = 0
    n_groups: int = 0
    groups: bytes = b""
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    counts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    faithful: bool = True       # the tokens' bytes are the text's

    def __add__(self, other: Aligned) -> Aligned:
        pairs, where = np.unique(np.concatenate([self.pairs, other.pairs]), return_inverse=True)
        counts = np.bincount(where, np.concatenate([self.counts, other.counts]), len(pairs)).astype(np.int64)
        return Aligned(self.n_first + other.n_first, self.n_second + other.n_second, self.n_groups + other.n_groups,
                       b";".join(g for g in (self.groups, other.groups) if g), pairs, counts, self.faithful and other.faithful)


class Aligner:
    """Aligns texts by a byte-level BPE vocabulary (a rank file) and a sentencepiece model.

    Every text is encoded with a space before it, which the second tokenizer adds by itself.
    """

    _open: dict[tuple[str, str], Aligner] = {}  # one for each Python worker and pair of files

    def __init__(self, first: str, second: str):
        with open(first, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.first = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.first_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.first_sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.second = sentencepiece.SentencePieceProcessor(model_file=second)
        pieces = [(self.second.id_to_piece(i), self.second.is_byte(i)) for i in range(self.second.get_piece_size())]
        self.pieces = [bytes([int(p[3:5], 16)]) if is_byte else p.replace("▁", " ").encode() for p, is_byte in pieces]
        self.second_sizes = np.array([len(p) for p in self.pieces])
        # An id as text with what follows it: another of its side, the other side, another group.
        self.texts = [f"{i}{mark}" for n, marks in ((len(self.first_sizes), ",|"), (len(pieces), ",;")) for mark in marks for i in range(n)]
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}  # of the words met so far
        self.groups: list[str] = []
        self.facts = np.zeros((0, 5), np.int64)  # tokens of both, groups, links, and whether a word's tokens hold other bytes
        self.pairs = np.zeros(0, np.int64)       # of all words' links
        self.starts = np.zeros(0, np.int64)

    @classmethod
    def at(cls, first: str, second: str) -> Aligner:
        if (first, second) not in cls._open:
            cls._open[first, second] = cls(first, second)
        return cls._open[first, second]

    def _learn(self, words: list[str]) -> None:
        """Align new words, all at once: each ends a group, so they are like one long text."""
        loose = [not w or w[0].isspace() or w[-1].isspace() for w in words]
        words = [w for w, x in zip(words, loose) if not x] + (apart := [w for w, x in zip(words, loose) if x])
        contents = [(" " + w).encode() for w in words]
        second = self.second.encode(words, num_threads=1)
        strange = np.zeros(len(words), np.int64)
        if b"".join([self.pieces[i] for i in chain.from_iterable(second)]) != b"".join(contents):
            strange[:] = [b"".join([self.pieces[i] for i in ids]) != c for ids, c in zip(second, contents)]
            self._add([w for w, x in zip(words, strange) if x], [""] * int(strange.sum()), np.tile([0, 0, 0, 0, 1], (int(strange.sum()), 1)), self.pairs[:0])
            return self._learn([w for w, x in zip(words, strange) if not x])
        close = "".join([" " + w for w in words[:len(words) - len(apart)]])
        a = np.array(list(chain(self.first.encode_ordinary(close), *(self.first.encode_ordinary(" " + w) for w in apart))), np.int64)
        b = np.fromiter(chain.from_iterable(second), np.int64)
        ends = np.cumsum([len(c) for c in contents])
        a_ends, b_ends = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b])
        # Links: the second tokens from the one at a first token's start to the one at its end.
        from_b = np.searchsorted(b_ends, a_ends - self.first_sizes[a], "right")
        many = np.searchsorted(b_ends, a_ends, "left") - from_b + 1
        each = np.repeat(from_b - np.cumsum(many) + many, many) + np.arange(many.sum())
        pairs = np.repeat(a, many) << SECOND | b[each]
        # The groups as text: both sides' tokens, in the order of their groups.
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        a_text = a + len(self.first_sizes) * (common[a_group] == a_ends)
        b_text = b + 2 * len(self.first_sizes) + len(self.pieces) * (common[b_group] == b_ends)
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        groups = "".join(map(self.texts.__getitem__, np.concatenate([a_text, b_text])[order].tolist())).split(";")
        last = [np.searchsorted(x, ends) + 1 for x in (a_ends, b_ends, common)]
        numbers = [np.diff(x, prepend=0) for x in last]
        links = np.diff(np.concatenate([[0], np.cumsum(many)])[last[0]], prepend=0)
        cuts = [0, *last[2].tolist()]
        self._add(words, [";".join(groups[i:j]) for i, j in zip(cuts, cuts[1:])], np.column_stack([*numbers, links, strange]), pairs)

    def _add(self, words: list[str], groups: list[str], facts: np.ndarray, pairs: np.ndarray) -> None:
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.groups += groups
        self.facts, self.pairs = np.concatenate([self.facts, facts]), np.concatenate([self.pairs, pairs])
        self.starts = np.cumsum(self.facts[:, 3]) - self.facts[:, 3]

    def align(self, texts: list[str]) -> list[Aligned]:
        """Each text's alignment; all of it is closed, as both tokenizers start and end with the text."""
        parts = [t.split(" ") for t in texts]
        words = set().union(*parts)
        if loose := {w for w in words if not w or w[0].isspace() or w[-1].isspace()}:
            # White space next to a space belongs to it: such texts are split between words only.
            parts = [p if loose.isdisjoint(p) else _BETWEEN_WORDS.split(t) for t, p in zip(texts, parts)]
            words = set().union(*parts)
        if len(self.number) > CACHED_WORDS:
            self._forget()
        new = list(words - self.number.keys())
        for i in range(0, len(new), LEARNT_WORDS):
            self._learn(new[i:i + LEARNT_WORDS])
        out = []
        for part in parts:
            at = np.fromiter(map(self.number.__getitem__, part), np.int64, len(part))
            first, second, groups, links, strange = self.facts[at].sum(axis=0).tolist()
            many = self.facts[at, 3]
            own, counts = np.unique(self.pairs[np.repeat(self.starts[at] - np.cumsum(many) + many, many) + np.arange(links)], return_counts=True)
            out.append(Aligned(first, second, groups, ";".join(map(self.groups.__getitem__, at.tolist())).encode(), own, counts, not strange))
        return out


@dataclass
class Fragment:
    """A byte range: the open prefix, the closed groups if it holds a place that closes one, and the open suffix."""

    prefix: bytes
    closed: Aligned | None = None
    suffix: bytes = b""

    @staticmethod
    def of(content: bytes, aligner: Aligner) -> Fragment:
        places = [m.start() for m in _CLOSED.finditer(content)]
        if not places:
            return Fragment(content)
        first, last = places[0], places[-1]
        return Fragment(content[:first], closed(content[first:last], aligner), content[last:])

    def compose(self, other: Fragment, aligner: Aligner) -> Fragment:
        between = (self.prefix if self.closed is None else self.suffix) + other.prefix
        if self.closed is not None and other.closed is not None:
            return Fragment(self.prefix, self.closed + closed(between, aligner) + other.closed, other.suffix)
        new = Fragment.of(between, aligner)  # the seam may show a place that neither side could see
        if self.closed is not None:
            if new.closed is None:
                return Fragment(self.prefix, self.closed, between)
            return Fragment(self.prefix, self.closed + closed(new.prefix, aligner) + new.closed, new.suffix)
        if other.closed is not None:
            if new.closed is None:
                return Fragment(between, other.closed, other.suffix)
            return Fragment(new.prefix, new.closed + closed(new.suffix, aligner) + other.closed, other.suffix)
        return new

    def whole(self, aligner: Aligner) -> Aligned:
        """The alignment, if nothing comes before or after the range."""
        return closed(self.prefix, aligner) + (self.closed or Aligned()) + closed(self.suffix, aligner)


def closed(content: bytes, aligner: Aligner) -> Aligned:
    """Alignment of a range that starts with a word's space and ends where a word does."""
    return aligner.align([content[1:].decode()])[0] if content else Aligned()


_BLOCK = "block long, pairs array<long>, counts array<long>, docs binary"


def _block(number: int, ids: list[int | None], found: list[Aligned], with_groups: bool) -> pd.DataFrame:
    """One row: the id pairs of some documents with their counts, and what is known of each document."""
    found = [a if a.faithful else Aligned() for a in found]
    pairs, where = np.unique(np.concatenate([a.pairs for a in found]), return_inverse=True)
    counts = np.concatenate([a.counts for a in found])
    docs = {"ids": ids, "n_first": [a.n_first for a in found], "n_second": [a.n_second for a in found], "n_groups": [a.n_groups for a in found],
            "groups": [a.groups.decode() if with_groups else hashlib.sha256(a.groups).hexdigest() if a.groups else "" for a in found],
            "sizes": [len(a.pairs) for a in found], "where": where.astype(np.int32), "counts": counts}
    total = np.zeros(len(pairs), np.int64)
    np.add.at(total, where, counts)
    return pd.DataFrame({"block": [number], "pairs": [pairs], "counts": [total], "docs": [zlib.compress(pickle.dumps(docs), 1)]})


def _short(docs: DataFrame, files: tuple[str, str], with_groups: bool) -> DataFrame:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = Aligner.at(*files), TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch["doc_id"].to_pylist(), batch["text"]
            place = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // BLOCK_BYTES
            edges = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(ids)]
            for a, b in zip(edges, edges[1:]):
                if a < b:
                    found = iter(aligner.align([t for t in texts[a:b].to_pylist() if t]))
                    every = [next(found) if filled else Aligned() for filled in pa.compute.fill_null(pa.compute.greater(pa.compute.binary_length(texts[a:b]), 0), False).to_pylist()]
                    yield pa.RecordBatch.from_pandas(_block(number, ids[a:b], every, with_groups), schema=_ARROW, preserve_index=False)
                    number += 1
                    del found, every
                    release_memory()
        aligner._forget()
        release_memory()

    return docs.mapInArrow(align, _BLOCK)


def _long(docs: DataFrame, files: tuple[str, str], with_groups: bool, range_bytes: int) -> DataFrame | None:
    """Blocks of one document each, whose ranges were aligned in different tasks; None if there are no such documents."""
    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = TaskContext.get().partitionId() << 32
        for part in parts:
            for doc_id, text in zip(part.doc_id.astype(object), part.text):
                content = b" " + text.encode()
                ranges = [content[i:i + range_bytes] for i in range(0, len(content), range_bytes)]
                yield pd.DataFrame({"key": key, "doc_id": pd.array([None if pd.isna(doc_id) else int(doc_id)] * len(ranges), "Int64"),
                                    "place": range(len(ranges)), "content": ranges})
                key += 1

    schema = "key long, doc_id long, place long, content binary"
    ranges = stored(docs.mapInPandas(cut, schema), "ranges")
    number, last = ranges.agg(F.count("key"), F.max("place")).first()
    if not number:
        return None

    def fragments(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield part.assign(content=[pickle.dumps(Fragment.of(c, Aligner.at(*files))) for c in part.content])

    def composed(rows: pd.DataFrame) -> Fragment:
        return reduce(lambda a, b: a.compose(b, Aligner.at(*files)), map(pickle.loads, rows.sort_values("place").content))

    def compose(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.head(1).assign(place=rows.place // FAN_IN, content=[pickle.dumps(composed(rows))])

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        doc_id = rows.doc_id.astype(object).iloc[0]
        whole = composed(rows).whole(Aligner.at(*files))
        return _block(~int(rows.key.iloc[0]), [None if pd.isna(doc_id) else int(doc_id)], [whole], with_groups)

    found = ranges.repartition(-(-number // 16), "key", "place").mapInPandas(fragments, schema)
    while last >= FAN_IN:
        found = found.groupBy("key", F.expr(f"place div {FAN_IN}")).applyInPandas(lambda _, rows: compose(rows), schema)
        last //= FAN_IN
    return found.groupBy("key").applyInPandas(finish, _BLOCK)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """(pair, links, best): how many links each id pair has, and whether no other pair of its second id has more."""
    links = (blocks.select(F.explode(F.arrays_zip("pairs", "counts")).alias("p"))
             .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.counts").alias("links")))
    # A second id has at most as many pairs as the first vocabulary has ids.
    same = Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << SECOND) - 1)))
    return links.withColumn("best", F.col("links") == F.max("links").over(same))


def align_tokenizers(docs: DataFrame, first: str, second: str, with_groups: bool = False, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """How the tokens of ``first`` (a byte-level BPE rank file) and ``second`` (a sentencepiece model) correspond in each document.

    Returns doc_id, n_first, n_second (tokens), n_groups, n_links, n_best (links whose id pair is the most
    frequent one of its second id), count_sum (the links' corpus-wide counts, added up) and ``groups``: their
    SHA-256, or with ``with_groups`` the groups themselves, as ``a1,a2|b1;a3|b2``.

    A text that is NULL, empty or not what its tokens spell has no tokens: zeros and an empty string.
    Repeated rows each give a row.  Other columns of ``docs`` are not used.
    """
    docs, files = docs.select(F.col("doc_id").cast("long"), "text"), (first, second)
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    blocks = _short(docs.where(size <= range_bytes), files, with_groups)
    if (longer := _long(docs.where(size > range_bytes), files, with_groups, range_bytes)) is not None:
        blocks = blocks.unionByName(longer)
    blocks = stored(blocks, "aligned")
    asked = blocks.select(F.col("block").alias("asker"), F.explode("pairs").alias("pair"))
    answers = asked.join(pair_counts(blocks), "pair")  # a pair has one row for each block at most

    def answer(block: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        docs = pickle.loads(zlib.decompress(block.docs[0]))
        known = known.sort_values("pair")
        links, best = (known[c].to_numpy()[docs["where"]] for c in ("links", "best"))
        ends = np.cumsum(docs["sizes"], dtype=np.int64)
        totals = lambda x: np.diff(np.concatenate([[0], np.cumsum(x, dtype=np.int64)])[np.concatenate([[0], ends])])
        return pd.DataFrame({"doc_id": pd.array(docs["ids"], "Int64"), "n_first": docs["n_first"], "n_second": docs["n_second"],
                             "n_groups": docs["n_groups"], "n_links": totals(docs["counts"]), "n_best": totals(docs["counts"] * best),
                             "count_sum": totals(docs["counts"] * links), "groups": docs["groups"]})

    return blocks.select("block", "docs").groupBy("block").cogroup(answers.groupBy("asker")).applyInPandas(
        answer, "doc_id long, n_first long, n_second long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def aligned_documents(spark, source_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies correspond in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    found = align_tokenizers(spark.read.parquet(f"{source_dir}/documents.parquet"),
                             os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
    return found.withColumnsRenamed({"n_first": "n_a", "n_second": "n_b", "groups": "groups_sha256"})
