"""Text corpus operators against their libraries, brute force and small made-up rows."""

from __future__ import annotations

import itertools
import os
import random
import time

import numpy as np
import pytest
import sentencepiece
import tokenizers
import xxhash

from pawtrail.llm import (decontamination, importance, language_id, resharding, sentence_pieces, simhash, token_counts,
                          toxicity, url_filter)
from pawtrail.llm.components import components, split_lists

# Made-up fragments with the characters that tokenizers treat apart.
PARTS = ["a", "aa", "the", "ing", " ", "  ", "\n", "\t", " ", "　", "é", "中文", "🙂", "'s", "12", "!", "▁", "\0",
         "<|endoftext|>", "<s>", "<0x0A>"]
SCHEMA = "doc_id long, text string, score string, shard string"


def odd_texts(count: int = 2000) -> list[str]:
    draw = random.Random(3)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 25))) for _ in range(count)] + ["a" * 5000, " " * 999, "ab" * 2000]


def vocabulary(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_docs(spark):
    rows = [(1, "one two three four five"), (2, "one two three four five"), (2, "one two three four five"), (3, None), (4, ""),
            (5, " \n "), (6, "word " * 30_000)]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def test_token_counts_match_the_library():
    path, texts = vocabulary("byte_bpe_50k.json"), odd_texts()
    library = tokenizers.Tokenizer.from_file(path)
    assert token_counts.TokenCounter(path).count(texts) == [
        len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_pieces_match_the_library_and_decode():
    path, texts = vocabulary("piece_bpe_32k.model"), odd_texts()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    merger = sentence_pieces.PieceMerger(path)
    ids = merger.encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == library.encode(texts, add_bos=True, add_eos=True)
    assert [merger.decode(x) for x in ids] == [t.replace("▁", " ") for t in texts]


def test_short_and_long_agendas_agree():
    merger = sentence_pieces.PieceMerger(vocabulary("piece_bpe_32k.model"))
    for text in odd_texts(300):
        text = text.replace(" ", "▁")[:60]
        assert merger.merge_short(text) == merger.merge_long(text)


def test_tokenizers_on_odd_rows(spark):
    docs = odd_docs(spark)
    counted = {r.doc_id: r for r in token_counts.count_tokens(docs, vocabulary("byte_bpe_50k.json")).collect()}
    assert (counted[3].n_tokens, counted[3].n_bytes, counted[6].over_limit, counted[6].score) == (0, 0, True, "x")
    model = vocabulary("piece_bpe_32k.model")
    pieces = sentence_pieces.decode_documents(sentence_pieces.encode_documents(docs, model), model)
    assert all(r.decoded == (r.text or "") for r in pieces.collect())
    assert sentence_pieces.digest_round_trips(docs.limit(0), model).count() == 0


def test_url_rules_and_terms(spark):
    urls = {"https://A.NET/x": "block", "http://m.example.net/en/1": "allow", "http://example.net": "allow",
            "http://notexample.com/de/": "allow", "http://cheap-pills.example.com/": "block", "http://cheap.example.com/": "allow",
            "http://essex.example.com/xxxl": "allow", "http://a.org/xxx": "block", "nothing": "allow", "": "allow", None: "allow"}
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, verdict string")
    found = url_filter.filter_urls(pages, ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]).collect()
    assert {r.url: r.verdict for r in found} == urls


def test_url_terms_from_a_file(spark, scratch):
    path = os.path.join(scratch, "terms.txt")
    with open(path, "w", encoding="utf-8") as file:
        file.write("# made up\n[soft]\nÄpfel pears\nplums\n\n[strict]\nstones\n[soft]\nstones\n")
    terms = url_filter.read_terms(path)
    assert terms == {"äpfel": False, "pears": False, "plums": False, "stones": True}
    urls = {"http://a/pears": 0, "http://a/pears-pears": 0, "http://a/pears/plums": 1, "http://a/STONES": 1, "http://a/Äpfel_pears": 1,
            "http://a/stonesx": 0, "x" * 100_000 + "/stones": 1, "http://casino/": 0}
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: int(r.verdict == "block") for r in url_filter.filter_urls(pages, terms=terms).collect()} == urls
    assert url_filter.filter_urls(pages.limit(0)).count() == 0


def plain_fingerprint(text: str, size: int) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[k:k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_count():
    for text in [*odd_texts(200), "A B c d E f a b c d"]:
        assert simhash.fingerprint(text, 4) == plain_fingerprint(text, 4)


def test_position_triples_cover_all_matches():
    from itertools import combinations
    triples = simhash.position_triples(4)
    assert all(any(set(t) <= set(c) for t in triples) for c in combinations(range(8), 4))


@pytest.mark.parametrize("block", [5, 2000])
def test_fingerprint_links_connect_like_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    draw = random.Random(5)
    prints = [draw.getrandbits(64) for _ in range(20)]
    while len(prints) < 150:  # chains of changed copies
        changed = draw.choice(prints)
        for bit in draw.sample(range(64), draw.randint(1, 6)):
            changed ^= 1 << bit
        prints.append(changed)
    prints = list(dict.fromkeys(prints))
    label = list(range(len(prints)))
    for _ in prints:
        label = [min(label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    rows = [(k, p - (1 << 64) if p >> 63 else p) for k, p in enumerate(prints)]
    links = simhash.link_fingerprints(spark.createDataFrame(rows, "node long, simhash long"), 4)
    found = {r.node: r.component for r in components(links).collect()}
    assert [found.get(k, k) for k in range(len(prints))] == label


def test_copies_leave_one_document(spark):
    docs = odd_docs(spark)
    kept = simhash.keep_one_of_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 6] and kept.columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_no_table_with_a_row_for_each_text_is_broadcast(spark, monkeypatch):
    monkeypatch.setattr("pawtrail.llm.components.BROADCAST_KEYS", 10)
    groups = simhash.near_duplicates(odd_docs(spark))
    postings = spark.range(1000).selectExpr("id AS node", "explode(array(id % 7, id % 11)) AS key")
    for table in (groups, split_lists(postings, ["key"], "node", 100)):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_toxic_wording_is_found_on_new_texts(spark):
    draw = random.Random(1)
    word = lambda: "".join(draw.choices(["an", "er", "th", "in", "on", "st", "re"], k=3))
    texts, labels = [], []
    for k in range(600):  # made-up words; "zorgbag" stands for an insult
        words = [word() for _ in range(40)]
        if k % 5 == 0:
            words[3] = words[20] = "zorgbag"
        texts.append(" ".join(words))
        labels.append(int(k % 5 == 0))
    model = toxicity.train_toxicity(texts[:400], labels[:400])
    docs = spark.createDataFrame([*zip(range(200), texts[400:]), (998, None), (999, "")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert [int(score[k] >= 0.3) for k in range(200)] == labels[400:]
    assert score[998] == score[999] < 0.3
    assert toxicity.train_toxicity([], []).toxic == b""


def test_languages_are_told_apart(spark):
    draw = random.Random(2)
    syllables = {"aa": ["tha", "ing", "her"], "bb": ["sch", "ung", "ber"]}
    rows = [(" ".join("".join(draw.choices(syllables[n], k=3)) for _ in range(30)), n) for _ in range(100) for n in syllables]
    model = language_id.train_language_model([t for t, _ in rows[:100]], [n for _, n in rows[:100]], steps=60)
    docs = spark.createDataFrame([*rows[100:], (None, "und"), ("", "und"), ("12 !", "und"), ("½ 3²", "und")], "text string, lang string")
    found = language_id.identify_language(docs, model).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)


def test_gradients_match_differences():
    draw = np.random.default_rng(0)
    inputs, recurrent = draw.normal(0, 0.5, (6, 256)), draw.normal(0, 0.5, (6, 2))
    windows, errors = draw.integers(60, 64, (5, 3)), draw.normal(size=(5, 2, 3))
    kept: list = []
    language_id.read_windows(windows, inputs, recurrent, kept)
    by_input, by_state = language_id.through_time(windows, recurrent, kept, errors)
    loss = lambda: float((language_id.read_windows(windows, inputs, recurrent) * errors).sum())
    for weights, gradient, at in ((recurrent, by_state, (1, 1)), (recurrent, by_state, (4, 0)), (inputs, by_input, (3, 61))):
        weights[at] += 1e-2
        up = loss()
        weights[at] -= 2e-2
        assert (up - loss()) / 2e-2 == pytest.approx(gradient[at], abs=2e-3)
        weights[at] += 1e-2


def test_sampling_takes_exactly_the_largest_keys(spark):
    docs = odd_docs(spark).union(spark.range(100, 400).selectExpr("id", "concat('text ', id)", "'x'", "'y'"))
    model = importance.QualityModel(np.zeros(importance.FEATURES), 0.0)
    drawn = importance.resample(docs.where("doc_id >= 100"), model, count=50).collect()
    everything = importance.resample(docs.where("doc_id >= 100"), model, count=1000).collect()
    assert {r.doc_id for r in drawn} == {r.doc_id for r in sorted(everything, key=lambda r: -r.sample_key)[:50]}
    assert importance.resample(docs, model, count=0).count() == 0


def test_weights_are_likelihood_ratios():
    def plain(text: str) -> tuple[list[int], list[bool]]:
        data, words = text.encode(), text.split()
        grams = [int.from_bytes(data[k:k + importance.GRAM], "big") % 2 ** 32 for k in range(len(data) - importance.GRAM + 1)]
        shift = 32 - importance.BUCKETS.bit_length() + 1
        return [(g * 2654435761 % 2 ** 32) >> shift for g in grams], [a == b for a, b in zip(words, words[1:])]

    def share(texts: list[str], part: int, feature: int, kinds: int) -> float:
        met = [f for t in texts for f in plain(t)[part]]
        return (met.count(feature) + importance.SMOOTHING) / (len(met) + importance.SMOOTHING * kinds)

    good, bad = ["a quiet morning by the sea", "the sea is calm"], ["buy buy buy now", "now now the sea"]
    model = importance.train_quality(importance.count_features(good + bad), good + bad, [1, 1, 0, 0])
    for text in ["the calm sea", "buy now now", "é", ""]:
        ratio = sum(np.log(share(good, part, f, kinds) / share(good + bad, part, f, kinds))
                    for part, kinds in ((0, importance.BUCKETS), (1, 2)) for f in plain(text)[part])
        assert importance.log_weight(model.ratios, text) == pytest.approx(ratio)
    assert importance.log_weight(model.ratios, None) == 0


def test_leaks_are_found_when_edited(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(600)]
    item = words[:30]
    edited = [w if k % 7 else "changed" for k, w in enumerate(item)]
    del edited[10]
    texts = [words[100:200] + item + words[200:250], words[300:400] + edited, words[400:600], item[:4] + words[450:500]]
    docs = spark.createDataFrame([*((k, " ".join(t).upper()) for k, t in enumerate(texts)), (8, None), (9, "")], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    found = decontamination.find_leaks(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 7), (1, 7)]
    assert sorted(r.doc_id for r in decontamination.remove_leaks(docs, items).collect()) == [2, 3, 8, 9]
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def edited(draw: random.Random, words: list[str], share: float) -> list[str]:
    """The words with about this share of them changed, dropped or preceded by another."""
    found = []
    for word in words:
        kind = draw.choice("cdi") if draw.random() < share else ""
        found += {"c": ["changed"], "d": [], "i": ["added", word], "": [word]}[kind]
    return found


def test_leaks_match_full_alignment(spark):
    draw = random.Random(6)
    fresh = lambda size: ["".join(draw.choices("abcdefghij", k=4)) for _ in range(size)]
    items = [fresh(size) for size in [1, 2, 3, 4, 5, 6, 7, 9, 12, 20, 40] * 4]
    texts = [fresh(60) + edited(draw, item, share) + fresh(60) for item in items for share in (0, 0.1, 0.2, 0.3)]
    texts += [fresh(30) + [w if k % 3 < 2 else "changed" for k, w in enumerate(item)] + fresh(30) for item in items]
    texts += [item[:size] for item in items for size in (1, 2, 5)] + [fresh(20_000) + items[-1]]
    docs = spark.createDataFrame([(k, " ".join(t), "x") for k, t in enumerate(texts)], "doc_id long, text string, score string")
    benchmark = spark.createDataFrame([(k, ", ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.find_leaks(docs, benchmark).collect()}
    hashed = [decontamination.word_hashes(" ".join(t)) for t in texts]
    due = {}
    for k, item in enumerate(items):
        own = decontamination.word_hashes(" ".join(item))
        for doc, words in enumerate(hashed):
            if np.isin(own, words).any() and (score := decontamination.align(own, words)) >= 0.5:
                due[doc, k] = score
    assert all(due[pair] == pytest.approx(score) for pair, score in found.items())
    intact = len(texts) - 1, len(items) - 1
    every_third = {(k + 4 * len(items), k) for k in range(len(items))} & set(due)
    # One word of an item of two is no leak.
    missed = [(len(items[k]), round(score, 2)) for (doc, k), score in due.items() if (doc, k) not in found and (len(items[k]), score) != (2, 0.5)]
    assert len(missed) <= 0.02 * len(due), missed
    assert every_third <= set(found) and intact in found
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0


def test_word_hashes_depend_on_words_alone():
    a, b = decontamination.word_hashes("One, two  ONE é" + "x" * 600), decontamination.word_hashes("one two")
    assert a[0] == a[2] == b[0] and a[1] == b[1] and len(a) == 4 and not len(decontamination.word_hashes(" ."))


def fewest_moved(sizes: list[int], capacities: list[int]) -> int:
    """The least that must leave its place, over all ways to give old shards to new ones."""
    ways = itertools.product(range(len(capacities)), repeat=len(sizes))
    return min(sum(max(0, sum(s for s, h in zip(sizes, way) if h == k) - c) for k, c in enumerate(capacities)) for way in ways)


def test_flow_moves_the_fewest_bytes():
    draw = random.Random(4)
    for _ in range(200):
        new = draw.randint(1, 4)
        sizes = [draw.randint(0, 30) for _ in range(draw.randint(1, new))]
        capacities = [sum(sizes) * (k + 1) // new - sum(sizes) * k // new for k in range(new)]
        home, kept = resharding.plan_transfers(sizes, capacities)
        assert sum(sizes) - sum(kept) == fewest_moved(sizes, capacities)
    # Files that fit together stay together.
    assert resharding.plan_transfers([6, 5, 4, 3], [9, 9])[1] == [6, 5, 4, 3]


def test_flow_takes_the_cheapest_paths():
    edges = [(0, 1, 4, 1), (0, 2, 2, 5), (1, 2, 2, 1), (1, 3, 1, 6), (2, 3, 5, 1)]
    ways = [f for f in itertools.product(*(range(e[2] + 1) for e in edges)) if f[0] == f[2] + f[3] and f[1] + f[2] == f[4]]
    most = max(f[0] + f[1] for f in ways)
    cost = lambda flow: sum(n * e[3] for n, e in zip(flow, edges))
    flow = resharding.cheapest_flow(edges, 0, 3)
    assert flow[0] + flow[1] == most and cost(flow) == min(cost(f) for f in ways if f[0] + f[1] == most)


def test_very_many_files_are_planned_quickly():
    draw = random.Random(5)
    blocks = [(f"file-{k}", 0, draw.randint(1, 10_000)) for k in range(100_000)]
    start = time.monotonic()
    place, moves = resharding.place_blocks(blocks, 500)
    assert time.monotonic() - start < 60
    filled = np.bincount(place, [b[2] for b in blocks])
    assert filled.max() - filled.min() < 10_000 and sum(moves) < 1_000


def test_resharding_keeps_every_row(spark, scratch):
    odd_docs(spark).repartition(3).write.parquet(f"{scratch}/docs")
    placed = resharding.reshard(spark, f"{scratch}/docs", 4).collect()
    assert sorted(map(str, (r.doc_id for r in placed))) == sorted("1 2 2 3 4 5 6".split())
    for shard in range(4):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_only_moved_rows_are_written(spark, scratch):
    docs = spark.range(1000).selectExpr("id AS doc_id", "repeat('x', 84) AS text")
    docs.where("doc_id < 600").coalesce(1).write.parquet(f"{scratch}/docs")
    docs.where("doc_id >= 600").coalesce(1).write.mode("append").parquet(f"{scratch}/docs")
    placed = resharding.reshard(spark, f"{scratch}/docs", 2)
    assert {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()} == {0: 500, 1: 500}
    written = [f for f in placed.inputFiles() if "/shards-" in f]
    assert spark.read.parquet(*written).count() == 100 and placed.select("doc_id").distinct().count() == 1000
    assert not [f for f in resharding.reshard(spark, f"{scratch}/docs", 1).inputFiles() if "/shards-" in f]
    docs.limit(0).write.parquet(f"{scratch}/none")
    assert resharding.reshard(spark, f"{scratch}/none", 2).count() == 0
