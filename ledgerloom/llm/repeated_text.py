"""Removal of long passages that an earlier document already has, by prefix doubling.

Every byte position is ranked by the string that starts there, for strings of 8, 16, 20, 32 and
finally ``LENGTH`` bytes: the rank of a longer string is a name for the pair of ranks at the
position and at a growing offset after it.  Spark groups equal ranks over all documents, and
positions whose rank is unique drop out before longer strings are named.

Two facts keep what is shuffled far below one row for each position, without losing a match:

* In any string of ``LENGTH`` bytes one 20-byte string has the smallest rank, its anchor.
  Equal strings have equal anchors at equal places, so it is enough to send the anchors, one for about
  16 positions, and to go on with those that occur in several documents.
* Neighbouring positions with one anchor form a run.  Where an anchor always has the same
  surroundings, its whole run is ranked as one string; only the other runs, at the
  edges of copied passages, are ranked position by position.

Documents are packed into blocks.  A block sends each rank once, with its earliest document, so
a passage that a third of all documents share is no larger than any other; the answers are
one or two bits for each rank.  Ranks are 64-bit names instead of sorted numbers: they need no global
order, and every task computes the same ones by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from ledgerloom.llm.scratch import release_memory, stored

LENGTH = 50                 # bytes of a repeated passage
ANCHOR = 20                 # too long for most turns of phrase, short enough to need few anchors
PRUNING = 5                 # bytes sent of ranks that only tell which positions can drop out
BLOCK_BYTES = 2 << 20       # text that is ranked together
SLICE_BITS = 17             # positions ranked at a time, so that the arrays stay in the processor's cache
GROUP_BYTES = 8 << 20      # text whose ranks one group gathers, about
LAST = np.iinfo(np.int64).max  # stands for a NULL doc_id: no document is earlier for it

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Names for pairs of ranks."""
    out = first * _A
    out += second
    out ^= out >> np.uint64(32)
    out *= _B
    return out


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


class _Runs:
    """Runs of positions with a common anchor in a block's documents."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        found = [self._slice(data, offsets, i) for i in range(0, len(data) - LENGTH + 1, 1 << SLICE_BITS)]
        empty = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        self.first, self.last, self.anchor, self.whole, self.ranks = (np.concatenate(x) for x in zip(empty, *found))
        self.document = np.searchsorted(offsets, self.first, "right") - 1

    @staticmethod
    def _slice(data: np.ndarray, offsets: np.ndarray, start: int) -> tuple[np.ndarray, ...]:
        part = np.ascontiguousarray(data[start:start + (1 << SLICE_BITS) + LENGTH - 1])
        n = len(part) - LENGTH + 1
        eight = np.ndarray(len(part) - 7, "<u8", part, strides=(1,))
        sixteen = _pair(eight[:-8], eight[8:])
        longer = _pair(sixteen[:-16], sixteen[16:])
        ranks = _pair(longer[:n], longer[LENGTH - 32:][:n])
        anchors = _pair(sixteen[:len(part) - ANCHOR + 1], eight[ANCHOR - 8:])
        place = np.uint64((1 << (SLICE_BITS + 1)) - 1)
        marked = (anchors & ~place) | np.arange(len(anchors), dtype=np.uint64)  # the leftmost of equal ranks is the smallest
        anchor = (_smallest(marked, LENGTH - ANCHOR + 1) & place).astype(np.int64)
        inside = np.ones(n, bool)  # strings that end in the document they start in
        for end in offsets[(offsets > start) & (offsets < start + n + LENGTH)] - start:
            inside[max(0, end - LENGTH + 1):end] = False
        new = np.r_[True, (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])]
        first = np.flatnonzero(new)
        last = np.r_[first[1:], n] - 1
        first, last = first[inside[first]], last[inside[first]]
        return first + start, last + start, anchors[anchor[first]], _pair(ranks[first], ranks[last] + (last - first).astype(np.uint64)), ranks


class _Block:
    """A block of documents and what the rounds so far have found out about it."""

    def __init__(self, rows: bytes):
        self.rows = pa.ipc.open_stream(rows).read_all().combine_chunks()
        text = self.rows["_text"].combine_chunks() if self.rows.num_rows else pa.array([], pa.large_binary())
        text = text.cast(pa.large_binary())
        self.offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1] if len(text) else np.zeros(1, np.int64)
        self.data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[self.offsets[0]:self.offsets[-1]]
        self.offsets = self.offsets - self.offsets[0]
        ids = self.rows["_id"].to_numpy() if self.rows.num_rows else np.zeros(0, np.int64)
        self.runs = _Runs(self.data, self.offsets)
        self.ids = ids[self.runs.document]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct anchors, and for each the rank of its run.  The rank's lowest bits tell whether the
        anchor occurs in several of the block's documents, and whether in different runs."""
        order = np.lexsort((self.runs.whole, self.runs.anchor))
        anchor, whole, document = self.runs.anchor[order], self.runs.whole[order], self.runs.document[order]
        starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]][:len(anchor)])
        ends = np.r_[starts[1:], len(anchor)] - 1 if len(starts) else starts
        several = np.minimum.reduceat(document, starts) != np.maximum.reduceat(document, starts) if len(starts) else starts > 0
        mixed = whole[starts] != whole[ends]
        self.index = np.empty(len(order), np.int64)  # of each run's anchor
        self.index[order] = np.repeat(np.arange(len(starts)), ends - starts + 1)
        return anchor[starts], (whole[starts] & ~np.uint64(3)) | several.astype(np.uint64) | (mixed.astype(np.uint64) << np.uint64(1))

    def strings(self, shared: np.ndarray, mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct ranks of the strings still in question, each with its earliest document."""
        shared, mixed = shared[self.index], mixed[self.index]
        runs, edges = np.flatnonzero(shared & ~mixed), np.flatnonzero(shared & mixed)
        sizes = self.runs.last[edges] - self.runs.first[edges] + 1
        single = np.repeat(self.runs.first[edges] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        self.first = np.r_[self.runs.first[runs], single]
        self.last = np.r_[self.runs.last[runs], single]
        ids = self.string_ids = np.r_[self.ids[runs], np.repeat(self.ids[edges], sizes)]
        ranks, self.string = np.unique(np.r_[self.runs.whole[runs], self.runs.ranks[single]], return_inverse=True)
        self.earliest = np.full(len(ranks), LAST)
        np.minimum.at(self.earliest, self.string, ids)
        return ranks, self.earliest

    def removed(self, earlier: np.ndarray) -> np.ndarray:
        """Bytes covered by a string that an earlier document has; ``earlier`` tells it for each rank
        of ``strings`` and its earliest document in this block."""
        gone = earlier[self.string] | (self.string_ids > self.earliest[self.string])
        change = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(change, self.first[gone], 1)
        np.add.at(change, self.last[gone] + LENGTH, -1)
        return np.cumsum(change[:-1]) > 0


def _packed(docs: DataFrame, block_bytes: int) -> DataFrame:
    """(block, rows): documents in blocks of about ``block_bytes``, stored so that every round sees the same ones."""
    rows = docs.withColumns({"_text": F.coalesce("text", F.lit("")).cast("binary"), "_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(int(LAST)))}).drop("text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            sizes = np.asarray(pa.compute.binary_length(batch["_text"]).to_numpy(zero_copy_only=False), np.int64)
            at = 0
            while at < len(sizes):
                take = int(np.searchsorted(np.cumsum(sizes[at:]), max(0, block_bytes - size), "right")) + (not held)
                if take:
                    held.append(batch.slice(at, take))
                    size, at = size + int(sizes[at:at + take].sum()), at + take
                if at < len(sizes):
                    yield _block_row(number, held)
                    number, held, size = number + 1, [], 0
        if held:
            yield _block_row(number, held)

    return stored(rows.mapInArrow(pack, "block long, rows binary"), "blocks")


def _block_row(number: int, batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    out = pa.BufferOutputStream()
    table = pa.Table.from_batches(batches).combine_chunks()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))) as writer:
        writer.write_table(table)
    return pa.RecordBatch.from_pydict({"block": pa.array([number], pa.int64()), "rows": pa.array([out.getvalue().to_pybytes()], pa.binary())})


_SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))
_SENT = "part int, block long, ranks binary, facts binary"
_ANSWER = "block long, part int, answer binary"


def _in_parts(ranks: np.ndarray, facts: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order in which ranks are sent, by part and then by fact, and the part of each."""
    part = (ranks % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((facts, part))  # equal documents side by side take little room once compressed
    return order, part[order]


def _low_bytes(values: np.ndarray, width: int) -> bytes:
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def _whole_numbers(content: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(content) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(content, np.uint8).reshape(-1, width)
    return out.view("<u8").ravel()


def _letters(block: int, ranks: np.ndarray, facts: np.ndarray, parts: int, width: int) -> pd.DataFrame:
    """One row for each part that has some of the ranks.  ``width`` bytes of each number are sent."""
    order, part = _in_parts(ranks, facts, parts)
    names, starts = np.unique(part, return_index=True)
    cut = lambda x: [_low_bytes(p, width) for p in np.split(x[order], starts[1:])] if len(x) else []
    return pd.DataFrame({"part": names, "block": block, "ranks": cut(ranks), "facts": cut(facts)})


def _read_answers(answers: list | None, ranks: np.ndarray, facts: np.ndarray, parts: int) -> np.ndarray:
    """The answers in the order of ``ranks``."""
    out = np.zeros(len(ranks), np.uint8)
    if len(ranks):
        by_part = sorted(answers, key=lambda a: a["part"])
        out[_in_parts(ranks, facts, parts)[0]] = np.concatenate([np.frombuffer(a["answer"], np.uint8) for a in by_part])
    return out


def _answered(letters: DataFrame, judge, width: int) -> DataFrame:
    """(block, answers): ``judge`` sees all ranks of a part with their facts, sorted by rank."""
    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        release_memory()
        sizes = [len(r) // width for r in rows.ranks]
        ranks, facts = (_whole_numbers(b"".join(rows[c]), width) for c in ("ranks", "facts"))
        order = np.argsort(ranks)
        starts = np.flatnonzero(np.r_[True, ranks[order][1:] != ranks[order][:-1]])
        out = np.empty(len(ranks), np.uint8)
        out[order] = judge(facts[order], starts, np.diff(np.r_[starts, len(ranks)]))
        return pd.DataFrame({"block": rows.block, "part": rows.part, "answer": [p.tobytes() for p in np.split(out, np.cumsum(sizes)[:-1])]})

    return letters.groupBy("part").applyInPandas(answer, _ANSWER).groupBy("block").agg(F.collect_list(F.struct("part", "answer")).alias("answers"))


def _judge_anchors(facts: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """1: the anchor occurs in several documents; 2: and its runs differ."""
    flags = np.bitwise_or.reduceat(facts & np.uint64(3), starts)
    whole = facts >> np.uint64(2)
    differ = np.minimum.reduceat(whole, starts) != np.maximum.reduceat(whole, starts)
    shared = (sizes > 1) | (flags & np.uint64(1) > 0)
    return np.repeat(shared + 2 * (differ | (flags & np.uint64(2) > 0)), sizes).astype(np.uint8)


def _judge_strings(facts: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """1: another block has the string in an earlier document."""
    ids = facts.view(np.int64)
    return (np.repeat(np.minimum.reduceat(ids, starts), sizes) < ids).astype(np.uint8)


def remove_repeated_passages(docs: DataFrame, block_bytes: int = BLOCK_BYTES, as_text: bool = False) -> DataFrame:
    """``docs`` without ``text``, with ``kept`` (its UTF-8 bytes less the removed ones), ``n_bytes``
    (before) and ``removed`` (spans of removed bytes).  With ``as_text``, ``kept`` is a string, and
    characters of which only a part was kept are left out.

    A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a document with
    a smaller doc_id.  Strings never cross documents and are judged on the input.  A NULL text
    is empty.  Rows that share a doc_id do not remove anything from each other; a NULL doc_id
    comes after all others.  Columns of ``docs`` named like the new ones are replaced.
    """
    docs = docs.drop("kept", "n_bytes", "removed", "_text", "_id")
    blocks = _packed(docs, block_bytes)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, size // GROUP_BYTES)

    def send_anchors(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in rows:
            for number, content in zip(part.block, part["rows"]):
                yield _letters(number, *_Block(content).anchors(), parts, PRUNING)
                release_memory()

    shared = stored(_answered(blocks.mapInPandas(send_anchors, _SENT), _judge_anchors, PRUNING), "anchors")

    def revived(content: bytes, answers: list) -> tuple[_Block, np.ndarray, np.ndarray]:
        block = _Block(content)
        flags = _read_answers(answers, *block.anchors(), parts)
        return block, *block.strings(flags & 1 > 0, flags & 2 > 0)

    def send_strings(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in rows:
            for number, content, answers in zip(part.block, part["rows"], part.answers):
                yield _letters(number, *revived(content, answers)[1:], parts, 8)
                release_memory()

    asked = blocks.join(shared, "block", "left")
    earlier = stored(_answered(asked.mapInPandas(send_strings, _SENT), _judge_strings, 8), "strings")
    schema = StructType([f for f in docs.schema if f.name != "text"] + [
        StructField("kept", StringType() if as_text else BinaryType()), StructField("n_bytes", LongType()), StructField("removed", _SPANS)])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                content, answers, known = (batch[c][i].as_py() for c in ("rows", "answers", "earlier"))
                block, ranks, earliest = revived(content, answers)
                yield from _without(block, block.removed(_read_answers(known, ranks, earliest, parts) > 0), as_text).to_batches()
                del block, ranks, earliest
                release_memory()

    return asked.join(earlier.withColumnRenamed("answers", "earlier"), "block", "left").mapInArrow(finish, schema)


def _without(block: _Block, gone: np.ndarray, as_text: bool) -> pa.Table:
    kept, spans = [], []
    for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist()):
        part = gone[a:b]
        kept.append(block.data[a:b][~part].tobytes() if part.any() else block.data[a:b].tobytes())
        edges = np.flatnonzero(np.diff(np.r_[False, part, False])).tolist() if part.any() else []
        spans.append([{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2])])
    kept = pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return (block.rows.drop_columns(["_text", "_id"]).append_column("kept", kept)
            .append_column("n_bytes", pa.array(np.diff(block.offsets), pa.int64())).append_column("removed", pa.array(spans, kind)))


def repeated_passages(spark, source_dir: str) -> DataFrame:
    """How much of every document repeats an earlier one, and what is left of it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
