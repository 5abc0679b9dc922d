"""The text operators against brute force, round trips and held-out accuracy, on small rows made here."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm import credentials, language, packing, passages, pieces, setjoin, toxicity, weaklabels
from fleetlens.llm.tokens import PieceEncoder
from fleetlens.llm.wordhash import text_slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, score int, row string"


def made_up_rows(seed=3):
    """Random words with copies, edited copies, shared passages and odd rows."""
    rng = random.Random(seed)
    names = ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 6))) for _ in range(400)]

    def words(n):
        return [rng.choice(names) for _ in range(n)]
    passage, base = words(70), words(120)
    rows = [(k, " ".join(words(rng.randint(1, 150)))) for k in range(30)]
    rows += [(k, " ".join(words(20) + passage + words(20))) for k in range(30, 40)]
    for k in range(40, 60):
        copy = list(base)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(len(copy))] = rng.choice(names)
        rows.append((k, " ".join(copy)))
    rows += [(60, None), (61, ""), (62, " \t\n"), (63, "one"), (64, "One"), (65, "a b"), (66, " ".join(base * 40)),
             (10, rows[10][1]), (None, "no key"), (67, rows[5][1].replace("a", "A"))]
    return [(k, t, 1, "x") for k, t in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA)


def shingles(text, n):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_jaccard_groups_equal_brute_force(docs):
    sets = {k: shingles(t, 4) for k, t, *_ in made_up_rows() if k is not None}
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and sets[a] and sets[b] and 100 * shared >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in setjoin.join_groups(docs, length=4, percent=85).collect() if r.doc_id is not None}
    assert got == {k: (len(sets[k]), find(k)) for k in sets}


def test_one_row_of_each_group_stays(docs):
    kept = setjoin.keep_one(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns
    assert len(ids) == len(set(ids)) and {60, 61, 62, None} <= set(ids) and not {64, 67} & set(ids)


def test_repeated_passages_equal_brute_force(docs):
    first = {}
    for k, t, *_ in made_up_rows():
        words = WORD.findall(t or "")
        for i in range(len(words) - 49 if k is not None else 0):
            window = tuple(words[i:i + 50])
            first[window] = min(first.get(window, k), k)
    want = collections.Counter()
    for k, t, *_ in made_up_rows():
        words, gone = WORD.findall(t or ""), set()
        for i in range(len(words) - 49 if k is not None else 0):
            if first[tuple(words[i:i + 50])] < k:
                gone |= set(range(i, i + 50))
        want[k, len(gone), tuple(w for i, w in enumerate(words) if i not in gone)] += 1
    got = collections.Counter((r.doc_id, r.n_removed, tuple(WORD.findall(r.text or ""))) for r in passages.remove_repeats(docs).collect())
    assert got == want and any(n for _, n, _ in got)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert setjoin.join_groups(none).count() == 0
    assert passages.remove_repeats(none).count() == 0
    assert credentials.scan(none).count() == 0
    assert language.predict(none, language.train(none.withColumn("lang", none.text))).count() == 0


def test_linked_credentials(spark):
    # Made-up credentials for this test.
    access, weak = "AKIA" + "ABCD" * 4, "Zz9/" * 10
    texts = [f"é {access} then {weak} at https://a.example/x", f"{weak} alone https://a.example/x", None, "",
             "token=abc token=token:abcdef", f"{access}{' x' * 400} {weak}", 'PASSWD" : "hunter22"']
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in credentials.scan(rows).collect()}
    assert spans == {0: "access:2:22,secret:28:68,endpoint:72:91", 1: "", 2: "", 3: "", 4: "", 5: "access:0:20",
                     6: "assign:0:19"}
    clean = {r.doc_id: r.text for r in credentials.redact(rows).collect()}
    assert clean[0] == "é [removed] then [removed] at [removed]" and clean[1] == texts[1] and clean[2] is None


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    parts = {"aa": ["lo", "mi", "ta", "ne"], "bb": ["schr", "ung", "ich", "ö"]}
    made = [(k, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30)), lang)
            for k, lang in enumerate(["aa", "bb"] * 60)]
    rows = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = language.train(rows.where("doc_id < 80"))
    odd = spark.createDataFrame([(900, None), (901, "12 !"), (902, "lomita")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language.predict(rows.select("doc_id", "text").union(odd), model).collect()}
    assert all(got[k] == lang for k, _, lang in made)
    assert (got[900], got[901], got[902]) == ("und", "und", "aa")


def test_toxic_words_are_learned(spark):
    rng = random.Random(2)
    made = []
    for k in range(400):
        words = [rng.choice("abcdefgh") * rng.randint(2, 6) for _ in range(20)]
        if k % 5 == 0:
            words[3] = rng.choice(["zonk", "zarg"])
        made.append((k, " ".join(words), int(k % 5 == 0)))
    rows = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    scorer = toxicity.train(rows.where("doc_id < 300"))
    got = {r.doc_id: r.score for r in rows.select("doc_id", weaklabels.text_score(rows, scorer)).collect()}
    assert all((got[k] >= 0.3) == bool(label) for k, _, label in made)


def tokenizer(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_piecewise_ids_equal_whole_text_ids():
    encoder, rng = PieceEncoder(tokenizer("byte_bpe_50k.json")), random.Random(4)
    bits = ["a", "b", " ", "  ", "\n", "\t", "'s", "é", "1", "!", " ", " ", "\x1c", "\x85", "　", "漢", "<|endoftext|>"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 14))) for _ in range(3000)]
    ids, cuts = encoder.encode(*text_slices(pa.array(texts)))
    want = [x.ids for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:])] == want


@pytest.mark.parametrize("limits", [packing.Limits(64, 3, 64), packing.Limits(256, 8, 100)])
def test_sequences_keep_all_limits(docs, limits):
    got = packing.pack(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), tokenizer("byte_bpe_50k.json"), limits=limits).toPandas()
    sequences = got.groupby("sequence_id")
    assert (sequences.length.sum() <= limits.tokens).all() and (sequences.size() <= limits.segments).all()
    assert (sequences.loss_tokens.sum() <= limits.loss_tokens).all()
    for _, part in got.sort_values("start").groupby("doc_id"):
        assert part.start.tolist() == np.cumsum([0, *part.length])[:-1].tolist() and part.length.sum() == part.doc_tokens.iloc[0]
    sizes = sequences.length.sum()
    assert (sizes & (sizes - 1) == 0).all()


def test_sampled_pieces_round_trip(docs):
    model = tokenizer("piece_bpe_32k.model")
    coded = pieces.encode(docs, model)
    back = collections.Counter((r.doc_id, r.text) for r in pieces.decode(coded, model).collect())
    assert back == collections.Counter((k, t or "") for k, t, *_ in made_up_rows())
    again = collections.Counter((r.doc_id, tuple(r.ids)) for r in pieces.encode(docs.repartition(5), model).collect())
    assert again == collections.Counter((r.doc_id, tuple(r.ids)) for r in coded.collect())


def test_common_phrases_make_no_long_index_lists(spark, monkeypatch):
    phrase = " ".join(f"shared{i}" for i in range(20))  # texts made up for this test
    texts = [f"{phrase} " + " ".join(f"w{n}x{i}" for i in range(40)) for n in range(200)]
    docs = spark.createDataFrame([*enumerate(texts), (200, texts[7] + " end")], "doc_id long, text string")
    longest, index = [], setjoin._index_lists

    def measured(classes):
        lists = index(classes)
        longest.append(max((r["count"] for r in lists.groupBy("list").count().collect()), default=0))
        return lists

    monkeypatch.setattr(setjoin, "_index_lists", measured)
    groups = {r.doc_id: r.component_id for r in setjoin.join_groups(docs).collect()}
    assert groups == {n: n for n in range(200)} | {200: 7}
    assert longest == [2]
