"""Document fingerprints from the terms that tell documents apart (I-Match).

A term counts if its inverse document frequency lies in a band: words that most documents use
say nothing, and very rare ones are mostly slips that a copy may not share.  The distinct terms left
are sorted, and those in each of ``SUBSETS`` random subsets of the lexicon are hashed together, so an
edit changes only the hashes of the subsets it touches.

So that texts of any length compare, each subset is nested: its terms carry random numbers, and
the halves, quarters, eighths ... with the smallest numbers are subsets too.  A text is hashed by the smallest one that
holds any of its terms.

Document frequencies are counted by Spark for ``SLOTS`` hashed terms, however large the vocabulary
is, and the band is kept as one bit for each: its size is fixed.  Everything is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 20
SUBSETS = 32                # at most 32: five bits of a term's number choose its subset
BAND = (1 / 2000, 1 / 10)   # share of all documents that hold a term
BETWEEN_WORDS = r"[^\p{L}\p{N}]+"

_BITS = 7                   # bits held by each byte of the lexicon, so that it reads as ASCII
_RANDOM = (1 << 59) - 1     # the bits of a term's number that do not choose its subset


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def term_numbers(text: str | Column) -> Column:
    """A 64-bit number for each distinct word of a text; a text without words is one term itself."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    none = F.xxhash64(F.lit(""))
    numbers = F.array_remove(F.array_distinct(F.transform(F.split(F.lower(text), BETWEEN_WORDS), lambda w: F.xxhash64(w))), none)
    return _let(numbers, lambda n: F.when(F.size(n) > 0, n).otherwise(F.array_remove(F.array(F.xxhash64(text)), none)))


def _slot(number: Column) -> Column:
    return number.bitwiseAND(F.lit(SLOTS - 1)).cast("int")


def fit_lexicon(docs: DataFrame, text: str = "text", band: tuple[float, float] = BAND) -> bytes:
    """The terms that between ``band[0]`` and ``band[1]`` of all documents hold, as one bit for each slot."""
    total = docs.count()
    found = (docs.select(F.explode(F.array_distinct(F.transform(term_numbers(text), _slot))).alias("slot"))
             .groupBy("slot").count().where(F.col("count").between(band[0] * total, band[1] * total))
             .groupBy(F.expr(f"slot div {_BITS}").alias("at")).agg(F.expr(f"bit_or(1 << (slot % {_BITS}))").alias("bits")))
    lexicon = bytearray(SLOTS // _BITS + 1)
    for at, bits in found.collect():  # at most as many rows as the lexicon has bytes
        lexicon[at] = bits
    return bytes(lexicon)


def fingerprint(text: str | Column, lexicon: bytes) -> Column:
    """The fingerprint of a text: a hash for each subset, empty where the text has none of its terms.

    Equal texts have equal fingerprints.  Where no term lies in the band all terms count.  The fingerprint of a
    NULL or empty text has only empty hashes.
    """
    held = F.lit(lexicon)

    def known(number: Column) -> Column:
        slot = _slot(number)
        return F.getbit(F.ascii(F.substring(held, F.floor(slot / _BITS).cast("int") + 1, F.lit(1)).cast("string")), slot % _BITS) == 1

    def hashed(terms: Column) -> Column:
        # Two numbers have the same leading bit if they differ in fewer bits than they share.
        finest = lambda least: F.filter(terms, lambda t: _let(t.bitwiseAND(F.lit(_RANDOM)), lambda r: r.bitwiseXOR(least) <= r.bitwiseAND(least)))
        least = F.array_min(F.transform(terms, lambda t: t.bitwiseAND(F.lit(_RANDOM))))
        digits = F.hex(F.xxhash64(_let(least, finest)).bitwiseAND(F.lit(0xFFFF)).bitwiseOR(F.lit(0x10000)))
        return F.when(F.size(terms) > 0, F.lower(F.substring(digits, 2, 4))).otherwise("")

    def subsets(terms: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda k: _let(
            F.filter(terms, lambda t: F.shiftrightunsigned(t, 59) == k), hashed))

    in_band = _let(term_numbers(text), lambda n: _let(F.filter(n, known), lambda b: F.when(F.size(b) > 0, b).otherwise(n)))
    return F.array_join(_let(F.sort_array(in_band), subsets), ".")


def likeness(one: str | Column, other: str | Column) -> Column:
    """Share of the subsets with terms of either text whose hashes agree; 1 for equal fingerprints."""
    pairs = F.arrays_zip(F.split(one, r"\.").alias("a"), F.split(other, r"\.").alias("b"))
    return _let(F.filter(pairs, lambda p: (p.a != "") | (p.b != "")), lambda used: F.when(F.size(used) == 0, F.lit(1.0)).otherwise(
        F.size(F.filter(used, lambda p: p.a == p.b)) / F.size(used)))


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """``docs`` with ``fingerprint``, from a lexicon of their own terms.

    Repeated rows are kept; a column of that name is replaced; an empty table stays empty.
    """
    return docs.withColumn("fingerprint", fingerprint("text", fit_lexicon(docs)))
