"""Fingerprints of terms, periodic runs and tokenizer alignment, against brute force on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from functools import reduce

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from ledgerloom.llm import term_fingerprints as terms
from ledgerloom.llm.periodic_runs import collapsed, find_periodic_runs, runs_of
from ledgerloom.llm.token_alignment import Aligner, Fragment, align_tokenizers

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]

# Made up for the tests: odd white space, scripts without spaces, special tokens' strings, control characters.
ODD = ["", " ", "a", "  two  spaces ", "\n\n line\n  next\tline \r\n", "日本語のテキスト、空白なし。", "x y  z", "<|endoftext|> <s> <0x41> </s>",
       "under ▁ score", "café déjà-vu naïve", "1234567 3.14 $9.99!", "a\x00b \x1c c\x85 d", "emoji 👩‍👩‍👧 end", "ﬁ ligature Å", "don't we'll 　wide", "aaaa" * 50]


def brute_runs(words):
    out = []
    for p in range(1, len(words) // 4 + 1):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            size = end + p - start
            smaller = any(words[start:start + size - r] == words[start + r:start + size] for r in range(1, p))
            if end > start and size >= max(6, 4 * p) and not smaller:
                out.append((start, size, p))
            start = max(end, start + 1)
    return sorted(out)


def test_runs_equal_brute_force():
    draw = random.Random(5)
    for _ in range(1500):
        words = [draw.randint(1, draw.choice([1, 2, 3, 6])) for _ in range(draw.randint(6, 120))]
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(words))
            period = draw.randint(1, 1 + (len(words) - at) // 3)
            for i in range(at, draw.randint(at, len(words))):
                words[i] = words[at + (i - at) % period]
        assert runs_of(np.array(words)) == brute_runs(words), words


def test_long_periods_and_long_texts_are_found():
    words = np.arange(1, 150_001)
    words[7:] = words[7 + np.arange(149_993) % 30_001]
    assert runs_of(words) == [(7, 149_993, 30_001)]
    assert runs_of(np.ones(150_000, np.int64)) == [(0, 150_000, 1)]


def test_runs_of_documents(spark):
    rows = [(1, "so  it goes\tso it goes so it goes\nso it goes on", "x"), (2, None, "x"), (2, None, "x"), (3, " \n", "x"), (4, "a a a a a", "x"), (None, "a a a a a a b", "x")]
    found = find_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    assert found.columns == ["doc_id", "text", "runs", "collapsed"]
    got = {(r.doc_id, r.collapsed, tuple(map(tuple, r.runs))) for r in found.collect()}
    assert got == {(1, "so it goes on", ((0, 12, 3),)), (2, "", ()), (3, "", ()), (4, "a a a a a", ()), (None, "a a a a a a b", ())}
    assert found.count() == 6 and find_periodic_runs(found.limit(0)).count() == 0


def alignment(text):
    """Groups and linked id pairs, from whole texts and the vocabulary's own libraries."""
    first = tokenizers.Tokenizer.from_file(FILES[0].replace(".tiktoken", ".json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    content = (" " + text).encode()
    letters = {chr(c): c for c in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    letters |= {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in letters.values())}
    a = first.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in a.ids]
    b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
    if not text or any(b"".join(t for _, t in x) != content for x in (a, b)):
        return 0, 0, "", []
    spans = [[(i, end - len(t), end) for (i, t), end in zip(x, np.cumsum([len(t) for _, t in x]).tolist())] for x in (a, b)]
    ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
    groups = ["|".join(",".join(str(i) for i, _, e in x if lo < e <= hi) for x in spans) for lo, hi in zip([0, *ends], ends)]
    return len(a), len(b), ";".join(groups), [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]


@pytest.mark.parametrize("range_bytes", [1 << 16, 40])
def test_alignment_equals_brute_force(spark, range_bytes):
    draw = random.Random(2)
    texts = ODD + [" ".join(draw.choices(ODD + "the cat sat on the mat , unbelievably tokenization".split(), k=draw.randint(1, 60))) for _ in range(40)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, None, 0), (3, texts[3], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block int").repartition(3)
    want = [(i, *alignment(t or "")) for i, t, _ in rows]
    links = Counter(p for *_, pairs in want for p in pairs)
    most = {b: max(n for (_, y), n in links.items() if y == b) for _, b in links}
    expected = Counter((i, a, b, len(groups.split(";")) if groups else 0, len(pairs), sum(links[p] == most[p[1]] for p in pairs), sum(links[p] for p in pairs), groups)
                       for i, a, b, groups, pairs in want)
    assert Counter(map(tuple, align_tokenizers(docs, *FILES, with_groups=True, range_bytes=range_bytes).collect())) == expected


def test_alignment_of_an_empty_table(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0


def test_fragments_compose_in_any_order():
    draw, aligner = random.Random(3), Aligner.at(*FILES)
    for _ in range(200):
        text = " ".join(draw.choices(ODD + ["some", "ordinary", "words"], k=12))
        content = b" " + text.encode()
        cuts = sorted(draw.choices(range(len(content) + 1), k=5))
        parts = [Fragment.of(content[a:b], aligner) for a, b in zip([0, *cuts], [*cuts, len(content)])]
        while len(parts) > 1:
            i = draw.randrange(len(parts) - 1)
            parts[i:i + 2] = [parts[i].compose(parts[i + 1], aligner)]
        got, want = parts[0].whole(aligner), aligner.align([text])[0]
        assert got.faithful == want.faithful
        if want.faithful:
            assert (got.n_first, got.n_second, got.n_groups, got.groups) == (want.n_first, want.n_second, want.n_groups, want.groups)
            assert np.array_equal(got.pairs, want.pairs) and np.array_equal(got.counts, want.counts)


def words_of(text):
    return {w for w in "".join(c if c.isalnum() else " " for c in text.lower()).split()}


def test_lexicon_holds_the_terms_in_the_band(spark):
    draw = random.Random(4)
    texts = [" ".join(["every"] + [f"w{int(draw.paretovariate(0.6))}" for _ in range(20)]) for _ in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    lexicon = terms.fit_lexicon(docs, band=(1 / 100, 1 / 4))
    held = Counter(w for t in texts for w in words_of(t))
    slots = {r.w: r.s for r in spark.createDataFrame([(w,) for w in held], "w string").select("w", (F.xxhash64("w").bitwiseAND(F.lit(terms.SLOTS - 1))).alias("s")).collect()}
    by_slot = Counter()
    for w, n in held.items():
        by_slot[slots[w]] += n
    for w in held:
        s = slots[w]
        assert bool(lexicon[s // 7] >> (s % 7) & 1) == (4 <= by_slot[s] <= 100), w


def test_fingerprints_tell_copies_from_others(spark):
    draw = random.Random(6)
    words = [f"word{i}" for i in range(3000)]
    texts = [" ".join(draw.choices(words, k=150)) for _ in range(60)]
    rows = [(i, t, t.upper() + "!", t.rsplit(" ", 15)[0], texts[i - 1]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, same string, near string, far string")
    lexicon = terms.fit_lexicon(docs)
    marks = docs.select(*[terms.fingerprint(c, lexicon).alias(c) for c in ("text", "same", "near", "far")])
    same, near, far = marks.agg(*[F.avg(terms.likeness("text", c)) for c in ("same", "near", "far")]).first()
    assert same == 1 and near > 0.7 and far < 0.1


def test_fingerprints_of_odd_texts(spark):
    texts = [None, "", "...", "!!!", "one", "one", "é"] + ["long " * 50_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    found = {r.doc_id: r.fingerprint for r in terms.with_fingerprints(docs).collect()}
    assert found[0] == found[1] == "." * (terms.SUBSETS - 1) and found[4] == found[5]
    assert len({found[i] for i in (1, 2, 3, 4, 6, 7)}) == 6
    assert terms.with_fingerprints(docs.limit(0)).count() == 0


def test_digest_of_groups(spark):
    docs = spark.createDataFrame([(1, "two words")], "doc_id long, text string")
    plain, whole = (align_tokenizers(docs, *FILES, with_groups=g).first().groups for g in (False, True))
    assert plain == hashlib.sha256(whole.encode()).hexdigest()
    assert collapsed("two words") == ([], "two words")
