"""Near duplicates and repeated passages against brute force, on made-up texts."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from ledgerloom.llm.repeated_text import remove_repeated_passages
from ledgerloom.llm.simhash import connected, fingerprint, group_links, simhash_groups, without_near_duplicates

WORDS = ["alpha", "Be", "gamma", "éta", "delta", "x"]


def plain_fingerprint(text):
    words = (text or "").translate({i: i + 32 for i in range(65, 91)}).encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, most=2):
    groups = {v: {v} for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= most and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for v in groups[b]:
                    groups[v] = groups[a]
    return groups


@pytest.mark.parametrize("text", [None, "", " \n\t", "One", "two Words", "É a b\tc  d", " ".join(map(str, range(700)))])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert fingerprint(text, 3) == plain_fingerprint(text)


@pytest.mark.parametrize("size", [1, 2, 9, 400])
def test_index_links_connect_every_pair_within_two_bits(size):
    draw = random.Random(size)
    base = [draw.getrandbits(64) for _ in range(4)]
    values = sorted({draw.choice(base) ^ sum({1 << draw.randrange(20) for _ in range(draw.randrange(6))}) for _ in range(size)})
    a, b = group_links(np.array(values, np.uint64), 2)
    linked = {v: {v} for v in values}
    for x, y in zip(a.tolist(), b.tolist()):
        assert y in components(values)[x]
        linked[x] |= linked[y]
        for v in linked[x]:
            linked[v] = linked[x]
    assert linked == components(values)


def test_connected_finds_the_smallest_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = dict(connected(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_groups_and_kept_documents(spark):
    draw = random.Random(5)
    texts = [None, "", "one", *[" ".join(draw.choice(WORDS) for _ in range(draw.randrange(1, 40))) for _ in range(60)]]
    rows = [(draw.choice([None, *range(50)]), draw.choice(texts), "kept", 7) for _ in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, `group` int")
    groups = components(sorted({plain_fingerprint(r[1]) for r in rows}))
    least = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            key = min(groups[plain_fingerprint(text)])
            least[key] = min(least.get(key, doc_id), doc_id)
    expected = sorted(((r[0], plain_fingerprint(r[1]), least.get(min(groups[plain_fingerprint(r[1])]))) for r in rows), key=str)
    found = simhash_groups(docs).collect()
    assert sorted(((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found), key=str) == expected
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(min(groups[plain_fingerprint(r.text)]) for r in kept.collect()) == sorted({min(g) for g in groups.values()})
    assert simhash_groups(docs.limit(0)).count() == 0


def plain_removal(rows):
    """Byte ranges that earlier documents have, by looking at every string of 50 bytes."""
    first, out, last = {}, [], 1 << 62
    for doc_id, text, _ in rows:
        data = (text or "").encode()
        for p in range(len(data) - 49):
            first[data[p:p + 50]] = min(first.get(data[p:p + 50], last), last if doc_id is None else doc_id)
    for doc_id, text, _ in rows:
        data = (text or "").encode()
        gone = set()
        for p in range(len(data) - 49):
            if first[data[p:p + 50]] < (last if doc_id is None else doc_id):
                gone.update(range(p, p + 50))
        kept = bytes(b for p, b in enumerate(data) if p not in gone)
        out.append((str(doc_id), len(data), len(data) - len(kept), sum(p - 1 not in gone for p in gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [700, 1 << 22])
def test_repeated_passages_are_those_brute_force_finds(spark, block_bytes):
    draw = random.Random(3)
    piece = lambda: draw.choice([" ".join(draw.choice(WORDS) for _ in range(draw.randint(1, 40))), "a" * draw.randint(0, 120),
                                 "a common passage that many of these made-up texts have, again and again "])
    rows = [(draw.choice([None, *range(60)]), None if draw.random() < 0.05 else "".join(piece() for _ in range(draw.randint(0, 6))), 1) for _ in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int").repartition(3)
    found = remove_repeated_passages(docs, block_bytes).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_bytes - len(r.kept), len(r.removed), hashlib.sha256(r.kept).hexdigest()) for r in found) == plain_removal(rows)
    assert remove_repeated_passages(docs.limit(0)).count() == 0
