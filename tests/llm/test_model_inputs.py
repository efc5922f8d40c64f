"""Fill-in-the-middle texts, language-model scores and vector codes against brute force and exact round trips, on small rows made up here."""

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.llm import fill_in_middle, language_model, vector_codes

DOCS = "doc_id long, text string, n int, form string, learn string"  # the last three are extra columns with clashing names


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(5)
    letters = ["river ", "Stone ", "облако ", "é", "語", "😀", "\t", "\n", "a", "<", "M"]  # one to four bytes a character
    rows = [(i, "".join(pick.choices(letters, k=pick.randint(0, 80))), 1, "x", "x") for i in range(300)]
    rows += [(300, None, None, None, None), (301, "", 1, "x", "x"), (302, "has a <S> mark", 1, "x", "x"), (303, "long ё text " * 30_000, 1, "x", "x")]
    rows += [(None, "no id at all", 1, "x", "x"), (7, "the id of another row", 1, "x", "x"), (7, "the id of another row", 1, "x", "x")]
    return spark.createDataFrame(rows, DOCS).cache()


def test_cuts_match_a_count_of_characters_and_texts_come_back(docs, monkeypatch):
    monkeypatch.setattr(fill_in_middle, "PIECE", 500)
    made = fill_in_middle.fill_in_middle(docs).withColumn("back", fill_in_middle.restore(F.col("form"), F.col("output")))
    texts = Counter((r["doc_id"], r["text"] or "") for r in docs.collect())
    rows = made.collect()
    assert Counter((r["doc_id"], r["back"]) for r in rows) == texts
    for r in rows:
        text, n = r["back"], len(r["back"])
        digest = hashlib.sha256(f"1:{'' if r['doc_id'] is None else r['doc_id']}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
        a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
        if not text or "<S>" in text or "<M>" in text or "<P>" in text or h3 % 100 >= 90:
            assert (r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == ("plain", None, None, text)
        else:
            form = "spm" if h4 % 100 < 20 else "psm"
            p, s, m = "<P>" + text[:a], "<S>" + text[b:], "<M>" + text[a:b]
            assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"]) == (n, form, a, b - a)
            assert r["output"] == (s + p if form == "spm" else p + s) + m
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def slow_probability(counts: dict, context: bytes, byte: int) -> float:
    """Partial matching by its definition, one byte at a time. ``counts``: bytes seen after each context."""
    p, excluded = 1.0, set()
    for start in range(len(context) + 1):
        seen = {b: n for b, n in counts.get(context[start:], {}).items() if b not in excluded}
        total = sum(seen.values())
        if byte in seen:
            return p * (2 * seen[byte] - 1) / (2 * total)
        if total:
            p *= len(seen) / (2 * total)
        excluded |= set(seen)
    return p / (256 - len(excluded))


def test_scores_match_a_slow_model(docs, spark, monkeypatch):
    monkeypatch.setattr(language_model, "STEP", 300)
    monkeypatch.setattr(language_model, "BLOCK", 2_000)
    monkeypatch.setattr(language_model, "FAN", 3)
    docs = docs.where("coalesce(length(text), 0) < 10000")
    rows = docs.collect()
    learn = lambda i: (i or 0) % 3 > 0
    words = lambda text: (text or "").encode().lower().split()
    read = lambda text: b"\n" * 5 + b" ".join(words(text)) + b"\n"
    counts: dict = {}
    tokens: Counter = Counter()
    for r in rows:
        if learn(r["doc_id"]):
            tokens.update([*words(r["text"]), None])
            data = read(r["text"])
            for i in range(5, len(data)):
                for size in range(6):
                    counts.setdefault(data[i - size : i], Counter())[data[i]] += 1
    total = sum(tokens.values())
    expected = []
    for r in rows:
        data, own = read(r["text"]), [*words(r["text"]), None]
        score = sum(math.log10(slow_probability(counts, data[i - 5 : i], data[i])) for i in range(5, len(data)))
        base = sum(math.log10((tokens[w] + 1) / (total + len(tokens) + 1)) for w in own)
        expected.append((-1 if r["doc_id"] is None else r["doc_id"], learn(r["doc_id"]), len(own), sum(tokens[w] > 0 for w in own), total, round(base, 6), round(score, 3)))
    made = language_model.score_texts(docs, F.coalesce("doc_id", F.lit(0)) % 3 > 0).collect()
    found = [(-1 if r[0] is None else r[0], *r[1:5], round(r[5], 6), round(r[6], 3)) for r in made]
    for a, b in zip(sorted(found), sorted(expected), strict=True):
        assert a == pytest.approx(b, abs=2e-3)
    context = b"river"
    assert sum(slow_probability(counts, context, b) for b in range(256)) == pytest.approx(1)


def test_scores_without_training_texts_or_documents(docs):
    one = language_model.score_texts(docs.where("doc_id = 301"), F.lit(False)).first()
    assert (one["n_tokens"], one["n_known"], one["train_tokens"]) == (1, 0, 0) and one["score"] == pytest.approx(-math.log10(256))
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_held_out_prose_is_likelier_than_shuffled_letters_and_than_without_training(spark):
    pick, parts = random.Random(1), "ri ver sto ne clo ud am ber fi eld".split()
    text = lambda: " ".join("".join(pick.choices(parts, k=4)) for _ in range(100))
    prose = [text() for _ in range(200)]
    rows = prose + ["".join(pick.sample(x, len(x))) for x in prose[:20]]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    of = lambda learn: {r["doc_id"]: r["score"] / len(rows[r["doc_id"]]) for r in language_model.score_texts(docs, learn).collect()}
    taught, untaught = of((F.col("doc_id") >= 20) & (F.col("doc_id") < 200)), of(F.lit(False))
    assert min(taught[i] for i in range(20)) > max(taught[i] for i in range(200, 220))
    assert all(taught[i] > untaught[i] / 4 for i in range(20))


def slow_codes(rows: list[tuple[int, list[int]]], rounds: int) -> tuple[dict, list]:
    """Codes, errors and codebooks by comparing every part with every entry."""
    size = len(rows[0][1]) // 8
    cut = {i: [tuple(v[p * size : (p + 1) * size]) for p in range(8)] for i, v in rows}
    books = [[cut[i][p] for i in sorted(cut)[:16]] for p in range(8)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, v: min(range(len(books[p])), key=lambda e: (far(books[p][e], v), e))
    for _ in range(rounds):
        for p in range(8):
            members: dict = {}
            for v in cut.values():
                members.setdefault(nearest(p, v[p]), []).append(v[p])
            for e, m in members.items():
                books[p][e] = tuple(sum(x) // len(m) for x in zip(*m))
    codes = {i: ("".join(f"{nearest(p, v[p]):02x}" for p in range(8)), sum(min(far(b, v[p]) for b in books[p]) for p in range(8))) for i, v in cut.items()}
    return codes, books


@pytest.mark.parametrize("size", [8, 32])
def test_vector_codes_match_a_direct_search(spark, monkeypatch, size):
    monkeypatch.setattr(vector_codes, "CHUNK", 150)
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(20, size))
    vectors = [(i, (centres[i % 20] + 0.05 * pick.normal(size=size)).tolist(), i % 3 or None, "x") for i in range(0, 800, 2)]
    vectors += [(i, [0.25] * size, 1, "x") for i in range(801, 900, 2)]  # equal vectors, on which many entries may tie
    odd = [(901, None, 1, "x"), (903, [None] * size, 1, "x"), (905, [float("nan")] * size, 1, "x"), (907, [float("inf")] * size, 1, "x")]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, label int, code string").repartition(3)
    coded, books = vector_codes.compress(table)
    expected, slow_books = slow_codes([(i, [math.floor(4096 * x) for x in v]) for i, v, _, _ in vectors], 6)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in coded.collect()} == expected
    assert [[tuple(e) for e in b] for b in books.tolist()] == slow_books


def test_vector_codes_of_few_short_and_no_vectors(spark):
    table = spark.createDataFrame([(2, [1.0], None), (1, [1.0, 2.0, 3.0], 5), (1, [], 5), (3, [1.0], None)], "vec_id long, embedding array<float>, label int")
    coded, books = vector_codes.compress(table)
    assert books.shape == (8, 4, 1) and {r["error"] for r in coded.collect()} == {0}
    assert vector_codes.compress(table.limit(0))[0].count() == 0


def test_hilbert_order_steps_between_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 2, indexing="ij"), -1).reshape(-1, 2)
    path = grid[vector_codes.hilbert(grid)]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_training_and_held_out_ids_are_told_apart_by_hash():
    assert zlib.crc32(b"") % 7 != 2  # documents without an id are learned from
