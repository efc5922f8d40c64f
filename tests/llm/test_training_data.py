"""Each operator against a brute-force version or an exact round trip, on small rows made up here, odd ones included."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.llm import byte_bpe, chat_tree, embedding_dedup, mixing, pu_classifier, quality_rules, sentencepiece_lattice, sharding, simhash_dedup, token_files, url_filter
from ordermill.operators.components import components

DOCS = "doc_id long, text string, lang string, source string, n_words string"  # the last is an extra column with a clashing name


def prose(seed, n=60):
    pick = random.Random(seed)
    return " ".join(pick.choice("river stone cloud amber field lantern paper silver window garden marble thread".split()) + str(pick.randint(0, 99)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i), "en", f"s{i % 3}", "x") for i in range(40)]
    rows += [(40, prose(1) + " end", "en", "s0", "x"), (41, None, None, None, None), (42, "", "en", None, "x"), (43, "one two\none two\n" * 400, "de", "s1", "x"), (None, prose(2), "en", "s1", "x"), (3, prose(3), "en", "s0", "x")]
    return spark.createDataFrame(rows, DOCS).cache()


def test_quality_measures_match_a_direct_count(docs):
    rows = quality_rules.with_measures(docs).select("row.text", "m.*").collect()
    for r in rows:
        words = (r["text"] or "").split()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)} if len(set(windows)) < len(windows) else set()
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))


def test_filters_keep_prose_and_the_documents_columns(docs):
    kept = quality_rules.filter_documents(docs)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert set(range(40)) <= ids and not ids & {41, 42, 43}
    assert quality_rules.filter_documents(docs.limit(0)).count() == 0


def test_a_small_source_keeps_its_own_limits_in_any_corpus(spark, monkeypatch):
    rows = [(i, prose(i), "en", "news", "x") for i in range(500)]
    rows += [(i, prose(i).replace(" ", " # "), "en", "code", "x") for i in range(500, 620)]  # each second word is a symbol
    rows += [(i, prose(i), lang, None, "x") for i, lang in enumerate([None, "de", "de"], 620)]
    docs = spark.createDataFrame(rows, DOCS).cache()
    for most in (10_000, 2):  # with 2, a group needs half of the documents to count as large
        monkeypatch.setattr("ordermill.llm.common.MAX_GROUPS", most)
        assert sorted(r["doc_id"] for r in quality_rules.filter_documents(docs).collect()) == list(range(623))


def test_classifier_tells_held_out_junk_from_prose(spark):
    rows = [(i, prose(i) if i % 4 else prose(i).upper().replace(" ", "!! ")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400, 2)] + [(999, None)], "doc_id long, quality int")
    weights, described = pu_classifier.train(docs, labels)
    scores = {r[0]: r[1] for r in described.where(pu_classifier.held_out("doc_id")).select("doc_id", pu_classifier.scorer(weights)("x")).collect()}
    assert min(s for i, s in scores.items() if i % 4) > max(s for i, s in scores.items() if not i % 4)
    assert pu_classifier.filter_documents(docs.limit(0), labels).count() == 0
    nearly_clean = docs.where("doc_id % 4 > 0 or doc_id = 8")  # what an earlier filter may leave
    kept = pu_classifier.filter_documents(nearly_clean, labels, docs)
    assert {r[0] for r in kept.select("doc_id").collect()} == {i for i in range(400) if i % 4}


def test_near_duplicates_match_all_pairs(docs):
    rows = [r for r in simhash_dedup.with_components(docs).collect() if r["doc_id"] is not None]
    group = {r["doc_id"]: r["doc_id"] for r in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if ((a["fp"] ^ b["fp"]) & (1 << 64) - 1).bit_count() <= simhash_dedup.RADIUS:
                    group[a["doc_id"]] = min(group[a["doc_id"]], group[b["doc_id"]])
    assert {r["doc_id"]: r["component_id"] for r in rows} == group
    kept = [r["doc_id"] for r in simhash_dedup.drop_near_duplicates(docs).collect()]
    assert sorted(x for x in kept if x is not None) == sorted({v for v in group.values()}) and kept.count(None) == 1


def test_a_large_family_of_edited_copies_is_searched_in_parts(spark, docs, monkeypatch):
    base = prose(7, 300)
    family = [(i, f"{base} {i}", "en", "s0", "x") for i in range(100, 220)]
    table = docs.unionByName(spark.createDataFrame(family, DOCS)).cache()
    whole = sorted(simhash_dedup.with_components(table).collect(), key=str)
    monkeypatch.setattr(simhash_dedup, "PART", 9)
    assert sorted(simhash_dedup.with_components(table).collect(), key=str) == whole
    assert len({r["component_id"] for r in whole if (r["doc_id"] or 0) >= 100}) < 60


def test_fingerprints_match_a_bit_by_bit_count(docs):
    import xxhash

    for r in simhash_dedup.with_components(docs).join(docs, "doc_id").collect():
        words = "".join(c.lower() if c.isascii() else c for c in r["text"] or "").split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), seed=42) for i in range(max(1, len(words) - 3))] if words else []
        if r["doc_id"] != 3:  # two different texts have this id
            assert r["fp"] & (1 << 64) - 1 == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_a_chain_in_any_order(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 101)]
    random.Random(5).shuffle(links)
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 1 for i in range(2, 41)} | {101: 100}


def test_mix_comes_near_its_targets(docs):
    assert mixing.targets({"a": 10, "b": 990}, {"a": 1, "b": 1}) == {"a": 30.0, "b": 970.0}
    rows, plan = mixing.plan_mix(docs)
    taken = rows.join(plan, F.col("source").eqNullSafe(F.col("s"))).groupBy("s").agg(F.sum(mixing.copies() * F.col("size")), F.first("target"), F.max("size")).collect()
    assert all(abs(n - target) <= largest for _, n, target, largest in taken)
    assert mixing.mix_documents(docs).columns == docs.columns and mixing.mix_documents(docs.limit(0)).count() == 0


def test_word_lattice_equals_the_models_encoder(spark):
    import sentencepiece

    model = sentencepiece_lattice.read_model()
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    words = ["▁ther", "▁héllo", "aaaaaaaaaaa", "▁日本①", "\n", "▁▁▁foo", "▁internationalisation"]
    table = sentencepiece_lattice.piece_table(spark, model)
    found = sentencepiece_lattice.encode_words(spark.createDataFrame([(w,) for w in words], "word string"), table, sp.piece_to_id("<0x00>")).collect()
    assert {r["word"]: r["ids"] for r in found} == {w: sp.encode("\n" + w)[2:] for w in words}
    pieces = spark.createDataFrame([("a", 1, -3.0), ("b", 2, -3.0), ("ab", 3, -4.0), ("ba", 4, -1.0)], "piece string, id int, score double")
    best = sentencepiece_lattice.encode_words(spark.createDataFrame([("abab",)], "word string"), pieces, 10, bpe=False)
    assert best.first()["ids"] == [1, 4, 2]


def test_piece_ids_of_whole_texts(docs):
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_lattice.read_model())
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    rows = sentencepiece_lattice.encode_documents(docs).collect()
    assert len(rows) == docs.count()
    assert all(r["ids"] == sp.encode(texts[r["doc_id"]]) and r["round_trip"] for r in rows)


def test_token_files_give_back_the_tokenizers_ids(spark, docs, scratch):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        model = f.read()
    token_files.write_token_files(docs, f"{scratch}/ids", model)
    found = sorted(token_files.read_digests(spark, f"{scratch}/ids").collect(), key=lambda r: r["start"])
    tokenizer, at = Tokenizer.from_str(model), 0
    rows = sorted(docs.collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"]))
    for r, doc in zip(found, rows, strict=True):
        ids = np.array(tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids + [0], "<u4")
        assert (r["doc_id"], r["start"], r["n_tokens"], r["ids_crc32"]) == (doc["doc_id"], at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    block = spark.read.parquet(f"{scratch}/ids").orderBy("shard", "block").first().asDict()
    first = tokenizer.encode(rows[0]["text"], add_special_tokens=False).ids + [0]
    assert token_files.read_ids(block, 0).tolist() == first and token_files.read_ids(block, 0, 7, 19).tolist() == first[7:19]


def test_token_files_hold_documents_without_an_id(spark, scratch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        model = f.read()
    large = 2**60 + 1  # not a whole number as a float
    rows = [(None, prose(1)), (large, prose(2)), (None, None), (-5, prose(3)), (None, prose(4))]
    read = []
    for name, part in (("all", rows), ("none", [r for r in rows if r[0] is None])):
        token_files.write_token_files(spark.createDataFrame(part, "doc_id long, text string").coalesce(1), f"{scratch}/{name}", model)
        read.append(sorted(token_files.read_digests(spark, f"{scratch}/{name}").collect(), key=lambda r: r["start"]))
    assert [r["doc_id"] for r in read[0]] == [-5, large, None, None, None]
    assert [r["ids_crc32"] for r in read[0][2:]] == [r["ids_crc32"] for r in read[1]] and len({r["ids_crc32"] for r in read[1]}) == 3


def test_encoder_cuts_spaces_as_the_tokenizer_does():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = byte_bpe.WordEncoder(f.read())
    pick = random.Random(1)
    texts = ["".join(pick.choice(["a", "b'll", " ", "  ", "\n", "\t", "é", "1", "!", "日"]) for _ in range(12)) for _ in range(3000)]
    assert [x.tolist() for x in encoder.encode(texts)] == [x.ids for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_encoder_classes_settled_characters_as_the_tokenizer_does():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = byte_bpe.WordEncoder(f.read())
    every = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    text = "".join(f"a{c}1" for c in every if not byte_bpe._UNSETTLED(c))
    assert byte_bpe._RUNS(text) == [text[a:b] for _, (a, b) in encoder.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
    words = [f"a{c}1b" for c in every[::7] if not c.isspace()]
    assert np.concatenate(encoder.encode(words[:9] + [" ".join(words)])).tolist() == [i for x in encoder.tokenizer.encode_batch(words[:9] + [" ".join(words)], add_special_tokens=False) for i in x.ids]


def test_encoder_looks_up_a_word_once_for_many_texts():
    class Counted(defaultdict):
        lookups = 0

        def __getitem__(self, key):
            Counted.lookups += 1
            return super().__getitem__(key)

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = byte_bpe.WordEncoder(f.read())
    encoder.runs = Counted(encoder.runs.default_factory)
    texts = ["the river, the stone and the cloud " * 20] * 50
    assert [x.tolist() for x in encoder.encode(texts)] == [x.ids for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert 0 < Counted.lookups < 20


def test_encoder_keeps_neighbouring_texts_apart():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = byte_bpe.WordEncoder(f.read())
    texts = ["", "a  ", "b", " ", " ", "  c", None, "d'", "s e\n", "\n f", " 日本 g", "", "<|endoftext|> h", "\u00a0", "i \u3000j", None]
    expected = [encoder.tokenizer.encode(x or "", add_special_tokens=False).ids for x in texts]
    assert [x.tolist() for x in encoder.encode(texts)] == expected
    assert [x.tolist() for x in encoder.encode(texts[3:7])] == expected[3:7] and encoder.encode([]) == []


@pytest.mark.parametrize("slot_bits", [18, 2])
def test_no_frequent_pair_is_left(monkeypatch, slot_bits):
    monkeypatch.setattr(token_files, "_SLOT_BITS", slot_bits)
    ids = np.r_[np.random.default_rng(1).integers(0, 12, 3000), np.full(500, 7), 5].astype("<u4")
    ends = np.r_[np.arange(50, 3000, 50), len(ids) - 1, len(ids)]
    rules, symbols, upto = token_files.compress(ids, ends, 12)
    last = np.isin(np.arange(1, len(symbols) + 1), upto)
    pairs = np.stack([symbols[:-1], symbols[1:]], 1)[~last[:-1]]
    assert np.unique(pairs, axis=0, return_counts=True)[1].max() < token_files.LEAST
    lengths = token_files.rule_lengths(rules, 12)
    assert token_files.expand_all(symbols, rules, lengths, 12).tolist() == token_files.expand(symbols, rules, 12).tolist() == ids.tolist()
    assert len(token_files.expand_all(symbols[: upto[-3]], rules, lengths, 12)) == ends[-3]


def test_cells_grow_with_the_vectors():
    assert [embedding_dedup.n_cells(n) for n in (0, 5000, 4096 * 4096, 10**9)] == [1, 2, 4096, 31622]


@pytest.mark.parametrize("cell", [4096, 4])
def test_embedding_links_match_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(embedding_dedup, "CELL", cell)
    pick = np.random.default_rng(2)
    base = pick.normal(size=(60, 8))
    vectors = [v.tolist() for v in np.concatenate([base, base[:20] + 0.05 * pick.normal(size=(20, 8)), base[:3]])]
    rows = [(i, v, i % 20 % 2) for i, v in enumerate(vectors)] + [(200, None, 1), (201, [0.0] * 8, 1), (202, vectors[0], None), (203, [float("nan")] * 8, 0)]
    found = {r["vec_id"]: r["n_links"] for r in embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    x = np.array(vectors, "f4").astype(float)
    cosine = x @ x.T / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(x, axis=1))
    label = np.arange(len(x)) % 20 % 2
    linked = ((cosine >= 0.98) & (label[:, None] == label)).sum(1) - 1
    assert found == dict(enumerate(linked.tolist())) | {i: 0 for i in range(200, 204)}


def test_chat_trees_share_turns_and_read_back(spark):
    # made-up chat turns, some with control strings in their texts
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "a <|im_end|> <\\| b"), (2, 0, "user", "hi"), (2, 1, "assistant", "other"), (3, 0, None, None), (4, 0, "assistant", "<|im_start|>")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat_tree.chat_digests(frame).collect()}
    for conv in (1, 2, 3, 4):
        own = [((r or ""), (t or "")) for c, _, r, t in turns if c == conv]
        learnt = "".join(t for r, t in own if r == "assistant")
        assert found[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (found[conv]["loss_chars"], found[conv]["loss_sha256"]) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        nodes = chat_tree.build_trees(frame, f.read())[0].collect()
    assert len(nodes) == 5  # the shared first turn is stored once
    assert all(r["position"] == sum(a["to"] - a["from"] for a in r["ancestors"]) for r in nodes)


def test_url_rules_and_templates(spark):
    urls = ["http://WWW.Example.com/en/1?x", "https://a.example.com/en/2", "http://b.net/es/3#y", "http://b.net/esx", None, "no url", "http://c.org", "http://mynet/es/1"]
    urls += [f"http://d.org/ads/{i}" for i in range(40)]
    pages = spark.createDataFrame([(i, u, True if i > 20 else None) for i, u in enumerate(urls)], "page_id long, url string, bad boolean")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, url_filter.RULES, F.col("bad")).collect()}
    assert [found[i]["rule"] for i in range(8)] == ["www.example.com/en/", "example.com/en/", "net/es/", None, None, None, None, None]
    assert [found[i]["verdict"] for i in range(9)] == ["allow", "block", "block", "allow", "allow", "allow", "allow", "allow", "block"]
    assert (found[0]["host"], found[0]["path"], found[4]["host"], found[6]["path"]) == ("www.example.com", "/en/1", "", "")


def test_small_blocked_sections_leave_a_hosts_other_pages_alone(spark):
    urls = [f"http://b.net/s{i % 60}/{i}" for i in range(3000)] + [f"http://b.net/es/{i}" for i in range(30)]  # 50 pages a section
    urls += [f"http://c.net/{i}/x" for i in range(300)] + [f"http://c.net/es/{i}" for i in range(9)]  # too few pages for a section
    urls += [f"http://d.org/{i}/x" for i in range(300)]
    pages = spark.createDataFrame([(i, u, True if "d.org" in u and i % 10 == 0 else None) for i, u in enumerate(urls)], "page_id long, url string, bad boolean")
    found = url_filter.judge_urls(pages, url_filter.RULES, F.col("bad")).collect()
    assert {urls[r["page_id"]] for r in found if r["verdict"] == "block"} == {u for u in urls if "/es/" in u or "d.org" in u}
    assert {r["template"] for r in found if r["host"] == "b.net"} == {f"b.net/{s}/*" for s in ["es", *(f"s{i}" for i in range(60))]}


def test_shards_are_even_and_stay_when_one_goes(spark):
    names = [f"n{i}" for i in range(10)]
    before, after = sharding.lookup_table(names, 1009), sharding.lookup_table(names[:-1], 1009)
    counts = np.bincount(before)
    assert counts.max() - counts.min() <= 1
    assert np.mean([a == b for a, b in zip(before, after) if a != 9]) > 0.8
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "k long, slot string")
    placed = sharding.place(rows, "k", names, 1009).collect()
    assert len(placed) == 3 and len({r["shard"] for r in placed if r["k"] == 1}) == 1


def test_url_templates_go_to_the_deepest_segment(spark):
    urls = [f"http://a.org/x/y/z/w/{'ads' if i % 2 else 'news'}/v/{i}" for i in range(60)] + ["http://a.org/" + "/".join(map(str, range(500))), "http://a.org"]
    pages = spark.createDataFrame([(i, u, i < 60 and i % 2 == 1 if i % 3 else None) for i, u in enumerate(urls)], "page_id long, url string, bad boolean")
    found = url_filter.judge_urls(pages, [], F.col("bad")).collect()
    assert {r["page_id"] for r in found if r["verdict"] == "block"} == {i for i in range(60) if i % 2}
    assert {r["template"] for r in found if r["page_id"] < 60} == {"a.org/x/y/z/w/ads/v/*", "a.org/x/y/z/w/news/v/*"}


def test_url_templates_find_held_out_labels_of_rules(spark):
    pick = random.Random(8)
    urls = [f"http://h{pick.randint(0, 9)}.{pick.choice(['net', 'org'])}/{pick.choice(['en', 'es', 'fr', 'de'])}/{i}" for i in range(4000)]
    bad = [".net/es/" in u or ".net/fr/" in u for u in urls]
    shown = [b if pick.random() < 0.8 else None for b in bad]
    pages = spark.createDataFrame(list(zip(range(4000), urls, shown)), "page_id long, url string, bad boolean")
    verdict = {r["page_id"]: r["verdict"] == "block" for r in url_filter.judge_urls(pages, [], F.col("bad")).collect()}
    held_out = [i for i in range(4000) if shown[i] is None]
    assert sum(verdict[i] == bad[i] for i in held_out) >= 0.99 * len(held_out)


def test_filters_take_columns_with_the_names_of_their_own(spark, docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    clashing = "row doc m w h at lines kept n_docs _limits n own of size n_words fp component_id keep id node component score x label hash taken target copies bucket".split()
    table = docs.drop("n_words").withColumns({c: F.lit("mine") for c in clashing})
    for stage in (quality_rules.filter_documents, lambda d: pu_classifier.filter_documents(d, labels, d), simhash_dedup.drop_near_duplicates, mixing.mix_documents):
        kept = stage(table)
        assert kept.columns == table.columns and all(r["n_docs"] == r["row"] == "mine" for r in kept.collect())
