"""Classifiers on held-out made-up rows, nearest neighbours and packing against exact answers."""

import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from ledgerloom.llm import packing
from ledgerloom.llm.neighbours import nearest_neighbours
from ledgerloom.llm.quality import score_quality
from ledgerloom.llm.toxicity import score_toxicity


def labelled(spark, bad_word, rows=600):
    """Made-up texts; those with ``bad_word`` in them carry label 1."""
    draw = random.Random(1)
    words = ["".join(draw.choice("abdelmnorst") for _ in range(draw.randrange(2, 9))) for _ in range(400)]
    bad = [draw.random() < 0.3 for _ in range(rows)]
    texts = [" ".join([draw.choice(words) for _ in range(draw.randrange(5, 80))] + [bad_word(draw)] * b) for b in bad]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(rows, None), (rows + 1, ""), (None, "x")], "doc_id long, text string")
    return docs, spark.createDataFrame([(i, int(b), int(b)) for i, b in enumerate(bad)] + [(None, 1, 1), (3, None, None)], "doc_id long, toxic int, quality int"), bad


@pytest.mark.parametrize("score, column", [(score_toxicity, "toxicity"), (score_quality, "quality")])
def test_classifiers_are_right_on_held_out_rows(spark, score, column):
    docs, labels, bad = labelled(spark, lambda d: "zyxx" + d.choice(["a", "el", "orn"]) + " zyxxo")
    found = {r.doc_id: r[column] for r in score(docs, labels).collect()}
    held = [i for i in range(len(bad)) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([(found[i] >= 0.5) == bad[i] for i in held]) > 0.95
    assert len(found) == len(bad) + 3 and all(0 <= s <= 1 for s in found.values())
    assert {r[column] for r in score(docs, labels.limit(0)).collect()} == {0.0}
    assert score(docs.limit(0), labels).count() == 0


def test_toxicity_counts_words_beyond_the_calibration_sample(spark):
    draw = random.Random(5)
    rare = ["".join(draw.choice("abdelmnorst") for _ in range(9)) for _ in range(60)]  # made up, from the letters of all other words
    docs, labels, bad = labelled(spark, lambda d: " ".join([d.choice(rare)] * 2), rows=3000)
    found = {r.doc_id: r.toxic for r in score_toxicity(docs, labels, rows_per_class=60).collect()}
    held = [i for i in range(len(bad)) if bad[i] and zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([found[i] for i in held]) > 0.95


def test_quality_learns_from_all_of_a_long_text(spark):
    draw = random.Random(6)
    texts, bad = [], [i % 2 for i in range(240)]
    for b in bad:  # made-up texts; the bad ones have one odd word, in the middle of 6000 characters
        words = ["".join(draw.choice("abdelmnorst") for _ in range(5)) for _ in range(1000)]
        words[500] = "zyxxo" if b else words[500]
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame(list(enumerate(bad)), "doc_id long, quality int")
    found = {r.doc_id: r.quality for r in score_quality(docs, labels).collect()}
    held = [i for i in range(len(bad)) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([(found[i] >= 0.5) == bad[i] for i in held]) > 0.95


def test_nearest_neighbours(spark):
    draw = np.random.default_rng(2)
    vectors = [v.tolist() for v in draw.normal(size=(1500, 24)) * draw.choice([0.1, 1], (1500, 1))]
    vectors[100:400] = [vectors[0]] * 300  # one vector with many copies
    odd = [(5000, None), (5001, []), (5002, [0.0] * 24), (5003, [float("nan")] * 24), (5004, [None] * 24), (5005, [1.0, 2.0]), (None, vectors[1])]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<float>")
    rows = nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()
    x, hits, queries = np.array(vectors, np.float32).astype(float), 0, range(0, 1500, 50)
    for q in queries:
        own = sorted((r for r in rows if r.query_id == q), key=lambda r: r["rank"])
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        exact = [i for i in np.lexsort((np.arange(1500), distance)) if i != q][:10]
        assert [r["rank"] for r in own] == list(range(1, 11)) and np.allclose([r.score for r in own], distance[[r.vec_id for r in own]])
        hits += len({r.vec_id for r in own} & set(exact))
    assert hits >= 0.9 * 10 * len(queries)
    assert [r.vec_id for r in sorted((r for r in rows if r.query_id == 0), key=lambda r: r["rank"])] == list(range(100, 110))
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_words_encoded_one_by_one_are_the_tokenizers_ids():
    vocabulary = packing.default_tokenizer()
    whole = Tokenizer.from_file(vocabulary.replace(".tiktoken", ".json"))
    texts = ["", "  ", "a  b", " a b ", "x\n y\t z  \n\n q", "trail ", "it's  we'll  ok 12 3", "<|endoftext|> a <|endoftext|>b\n", "a \x1c b", "é  　 ü\xa0 x", "Plain words, here."]
    found = packing.WordEncoder(vocabulary).encode(texts)
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert isinstance(packing.WordEncoder(vocabulary).encoding, tiktoken.Encoding)


def test_packing_is_complete_gapless_and_tight(spark):
    draw = random.Random(4)
    rows = [(draw.choice([None, *range(500)]), draw.choice([None, "", "word " * int(draw.lognormvariate(4, 1))])) for _ in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = packing.pack_pieces(packing.stored(packing.tokenised_pieces(docs, packing.default_tokenizer(), 64, ids=True), "pieces"), 64, island=100)
    found = pieces.toPandas().sort_values(["sequence_id", "offset"])
    lengths = found.groupby("sequence_id").length
    assert (found.offset == lengths.cumsum() - found.length).all() and lengths.sum().max() <= 64
    assert found.serial.is_unique and [zlib.crc32(i) for i in found.ids] == found.ids_crc32.tolist()
    assert (found.piece == 0).sum() == len(rows) and lengths.ngroups <= 1.02 * found.length.sum() / 64 + 1
    assert (found[found.piece > 0].length == 64).all()
    assert packing.pack_documents(docs.limit(0), packing.default_tokenizer()).count() == 0


def test_sequences_that_cannot_be_filled_exactly_are_still_merged(spark):
    for lengths in ([5] * 3000, [5] * 3000 + [1], [1] * 700):  # 12 pieces of 5 fit into 64, and 4 tokens stay free
        pieces = spark.createDataFrame(list(enumerate(lengths)), "serial long, length long")
        found = packing.pack_pieces(pieces, 64, island=100).toPandas()
        assert len(found) == len(lengths) and found.groupby("sequence_id").length.sum().max() <= 64
        assert found.sequence_id.nunique() == (250 if 5 in lengths else 11)
