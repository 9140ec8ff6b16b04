"""Each operator against a plain Python version, over texts invented for these tests."""

import os
import random
import re
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tillroll.llm import decontamination, lines, packing, quality, repeats, simhash, token_counts
from tillroll.llm import token_files, tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
NAMES = "doc_id long, text string, row_key string, n_lines string, score string, words string"


def _texts():
    pick = random.Random(7)
    vocabulary = ["".join(pick.choices("abcdeé", k=pick.randint(1, 7))) for _ in range(400)]
    base = [" ".join(pick.choices(vocabulary, k=n)) for n in (60, 90, 200, 3000)]
    near = base[1].split(" ")
    near[40] = "changed"
    page = "\n".join(" ".join(pick.choices(vocabulary, k=12)) for _ in range(20))
    return [None, "", " \n ", "word", "Two words", *base, base[0], " ".join(near), "x " * 80,
            base[2][:400] + "\n" + base[3][-600:], page, page.replace("a", "a", 1) + " more",
            base[1] + " end", "same line here now ok\nsame line here now ok\n\nok now here line same"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "a", "b", None, "c") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, NAMES).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], NAMES)


def test_repeated_passages(docs, none):
    split = [WORD.findall(t or "") for t in _texts()]
    seen = {}
    for d, w in enumerate(split):
        for i in range(len(w) - 34):
            seen.setdefault(tuple(w[i:i + 35]), []).append((d, i))
    gone = {(d, i + k) for places in seen.values() if len(places) > 1 for d, i in places for k in range(35)}
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for d, w in enumerate(split):
        kept = [x for i, x in enumerate(w) if (d, i) not in gone]
        assert (found[d].n_words, found[d].n_removed, found[d].kept) == (
            len(w), len(w) - len(kept), " ".join(kept))
    assert repeats.remove_repeats(none).count() == 0


def test_crowded_anchors_give_the_same_result(docs, monkeypatch):
    before = sorted(repeats.remove_repeats(docs).collect())
    monkeypatch.setattr(repeats, "SHARD_PIECES", 0)
    assert sorted(repeats.remove_repeats(docs).collect()) == before


def test_equal_rows_are_copies(spark):
    text = " ".join(str(i) for i in range(40))
    twice = spark.createDataFrame([(None, text), (None, text)], "doc_id long, text string")
    assert [r.n_removed for r in repeats.remove_repeats(twice).collect()] == [40, 40]


def test_repeated_lines(docs, none):
    earlier, expected = [], {}
    for d, text in enumerate(_texts()):
        kept = []
        for line in (text or "").split("\n"):
            s = set(WORD.findall(line))
            if not any(len(s & e) >= 0.8 * len(s | e) for e in earlier if s):
                kept.append(line)
            earlier.append(s)
        expected[d] = "\n".join(kept)
    found = lines.drop_repeated_lines(docs)
    assert {r.doc_id: r.text or "" for r in found.collect()} == expected
    assert found.columns == ["doc_id", "text", "row_key", "score", "words", "n_lines", "n_removed"]
    assert lines.drop_repeated_lines(none).count() == 0


def test_all_candidates_give_the_same_lines(docs, monkeypatch):
    before = sorted((r.doc_id, r.text or "") for r in lines.drop_repeated_lines(docs).collect())
    monkeypatch.setattr(lines, "EARLIEST", 1)
    monkeypatch.setattr(lines, "CANDIDATES", 1)
    assert sorted((r.doc_id, r.text or "") for r in lines.drop_repeated_lines(docs).collect()) == before


def test_later_sets_of_a_word_are_marked_across_batches(spark, monkeypatch):
    """Sets too different to match: each one past the first 64 may have candidates not looked at."""
    monkeypatch.setattr(lines, "EARLIEST", 64)
    rows = spark.range(100).selectExpr("1 word", "id digest", "10 n", "9 at", "0L signature", "id doc_id", "0 line")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 10)
    try:
        found = lines._first_candidates(rows, 0.8).collect()
    finally:
        spark.conf.set(size, before)
    assert sorted((r.one, r.other) for r in found) == [(i, None) for i in range(65, 100)]


def test_near_copies_propose_one_match_each(spark):
    """A large group of near copies must not turn into many pairs for each of its sets."""
    rows = spark.range(100).selectExpr("id % 4 word", "id div 4 digest", "10 n", "0 at", "0L signature",
                                       "id div 4 doc_id", "0 line")
    found = lines._first_candidates(rows, 0.8).collect()
    assert sorted((r.one, r.other, r.more) for r in found) == [(i, 0, i > 1) for i in range(1, 25)]


def _fingerprint(text):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))]
    return sum(1 << b for b in range(64) if w and 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs, none):
    prints = [_fingerprint(t) for t in _texts()]
    group = list(range(len(prints)))
    for a, b in combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == dict(enumerate(zip(prints, group)))
    assert {r.doc_id for r in simhash.keep_first_of_each_group(docs).collect()} == set(group)
    assert simhash.near_duplicates(none).count() == 0


def test_trie_finds_all_near_prints():
    pick = np.random.default_rng(3)
    flips = np.uint64(1) << pick.integers(0, 64, (300, 3)).astype(np.uint64)
    prints = np.unique(np.concatenate((pick.integers(0, 4, 300).astype(np.uint64) ^ flips[:, 0],
                                       flips[:, 0] ^ flips[:, 1] ^ flips[:, 2])))
    a, b = simhash.trie_links(prints, np.zeros(len(prints), np.int64), 3)
    wanted = {(i, j) for i, j in combinations(range(len(prints)), 2)
              if int(prints[i] ^ prints[j]).bit_count() <= 3}
    assert {(min(p), max(p)) for p in zip(a.tolist(), b.tolist())} == wanted


def test_crowded_trie_nodes_are_split(docs, monkeypatch):
    before = sorted(simhash.near_duplicates(docs).collect())
    split = simhash._split_large_nodes
    monkeypatch.setattr(simhash, "_split_large_nodes", lambda *a: split(*a, node_rows=0))
    assert sorted(simhash.near_duplicates(docs).collect()) == before


def test_benchmark_items(spark, docs, none):
    texts = _texts()
    items = [(1, texts[7][100:400].upper()), (2, "WORD"), (3, "two, words"), (4, None), (None, texts[5]),
             (5, "x x x x x x x x x x x"), (6, "not there at all"), (2, "word")]
    found = {r.doc_id: r for r in decontamination.find_items(
        docs, spark.createDataFrame(items, "item_id long, text string")).collect()}

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                          re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for d, text in enumerate(texts):
        w, hit, ids = split(text), set(), set()
        for item, passage in items:
            p = split(passage)
            n = min(10, len(p))
            windows = {tuple(p[i:i + n]) for i in range(len(p) - n + 1)} if p else set()
            at = [i for i in range(len(w) - n + 1) if tuple(w[i:i + n]) in windows]
            hit |= {i + k for i in at for k in range(n)}
            ids |= {str(item)} if at and item is not None else set()
        assert (found[d].n_words, found[d].n_hit, found[d].item_ids) == (len(w), len(hit), sorted(ids))
    clean = decontamination.without_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {
        d for d in found if not found[d].n_hit}
    assert decontamination.find_items(docs, none.selectExpr("doc_id item_id", "text")).count() == len(texts)


def test_quality_model_on_held_out_rows(spark):
    pick = random.Random(1)
    good = [" ".join(pick.choices(["the", "of", "and", "house", "river"], k=30)) for _ in range(120)]
    bad = [" ".join(pick.choices(["##x", "buy!!", "|", "$$$"], k=30)) for _ in range(60)]
    rows = [(i, t, None) for i, t in enumerate(good + bad)] + [(900, None, "x"), (901, "", "x")]
    texts = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i < 120), 0) for i in range(180)],
                                   "doc_id long, quality int, toxic int")
    scored = quality.score(texts, quality.fit(texts.where(~quality.held_out()), labels)).collect()
    assert all((r.score >= 0.5) == (r.doc_id < 120) for r in scored if r.doc_id < 900)
    assert len({r.score for r in scored if r.doc_id >= 900}) == 1
    assert quality.score(texts, quality.fit(texts, labels.where("false"))).count() == len(rows)


TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_pieces_encode_like_whole_texts(name):
    pick = random.Random(2)
    parts = [*"ab é'1!#\n\t \r\x1c\x85\xa0　▁", "<|endoftext|>", "</s>", "   ", "́", "\0"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 14))) for _ in range(3000)] + ["", "x" * 3000]
    encoder = tokens.encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    whole = encoder.library.encode(texts) if name.endswith("model") else [
        e.ids for e in encoder.library.encode_batch(texts, add_special_tokens=False)]
    ids, ends = encoder.encode(texts)
    assert [x.tolist() for x in np.split(ids, ends[:-1])] == whole
    assert encoder.count(texts).tolist() == [len(w) for w in whole]


@pytest.mark.parametrize("name", TOKENIZERS[:2])
def test_columns_are_encoded_without_a_string_for_each_piece(name, monkeypatch):
    pick = random.Random(5)
    parts = [*"ab é'1!\n\t \x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000\u2014\u4e00", "  ", "<|endoftext|>"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 14))) for _ in range(3000)] + [None, "", "x" * 3000, ""]
    encoder = tokens.encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    monkeypatch.setattr(encoder, "pieces", None)
    ids, ends = encoder.encode_column(pa.array(texts))
    assert [x.tolist() for x in np.split(ids, ends[:-1])] == [
        encoder.library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_token_files_round_trip(spark, docs, tmp_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZERS[0])
    token_files.write_token_ids(docs, f"{tmp_dir}/ids", path, end_id=2)
    library, start = tokens.encoder(path).library, 0
    for r in token_files.read_token_ids(spark, f"{tmp_dir}/ids").orderBy("doc_id").collect():
        ids = library.encode(_texts()[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens, r.ids) == (start, len(ids), ids)
        start += len(ids)
    counts = {r.doc_id: r.n_bytes for r in token_counts.count_tokens(docs, path).collect()}
    assert counts == {i: len((t or "").encode()) for i, t in enumerate(_texts())}


def test_packing_places_every_token_once(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZERS[1])
    placed = packing.pack_documents(docs, path, end_id=0, capacity=128).collect()
    library, ends = tokens.encoder(path).library, {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        ids = library.encode(_texts()[r.doc_id] or "", add_special_tokens=False).ids + [0]
        piece = np.array(ids[r.start:r.start + r.length], "<u4")
        assert r.start == 128 * r.piece and crc32(piece.tobytes()) == r.ids_crc32
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 128
    assert len(ends) == 86  # the fewest possible for these lengths, by exhaustive search
    assert packing.pack_documents(none, path, end_id=0).count() == 0
    plan = packing.pack_documents(docs, path, end_id=0)._jdf.queryExecution().executedPlan().toString()
    assert "ids_crc32:bigint" in plan and "ids:array" not in plan  # token ids aren't read to pack



def test_quality_weights_reach_the_least_loss():
    random = np.random.default_rng(5)
    sets = [np.sort(random.choice(40, 6, replace=False)) for _ in range(60)]
    sign, ratio = np.where(random.random(60) < 0.6, 1, -1), np.zeros(quality.FEATURES)
    ratio[:40] = random.normal(size=40)
    rows = np.zeros((60, 41))
    for row, s in zip(rows, sets):
        row[s], row[40] = ratio[s] / np.linalg.norm(ratio[s]), 1

    def loss(w, cost):
        return w @ w / 2 + cost * np.maximum(0, 1 - sign * (rows @ w)).sum()

    for cost in (0.3, 3.0):
        model = quality._dual_coordinate_descent(sets, sign, ratio, cost, rounds=3000)
        # Brute force: gradient steps on the dual, cut to its box.
        signed, dual = rows * sign[:, None], np.zeros(60)
        for _ in range(100_000):
            dual = np.clip(dual + 0.01 * (1 - signed @ (signed.T @ dual)), 0, cost)
        found = np.append(model.weights[:40] / ratio[:40], model.constant)
        assert loss(found, cost) == pytest.approx(loss(signed.T @ dual, cost), rel=1e-3)


def test_quality_ratios_count_every_labelled_document(spark):
    texts = ["good words here", "", None, "bad bad bad bad", "other good words", "bad words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = quality.ngram_sets(docs).withColumn("quality", F.expr("int(doc_id not in (3, 5))"))
    counts = np.ones((2, quality.FEATURES))
    for row in known.collect():
        counts[row.quality, np.frombuffer(row.ngrams, "<u2")] += 1
    share = counts / counts.sum(1, keepdims=True)
    assert np.allclose(quality._log_count_ratios(known), np.log(share[1] / share[0]))


def test_quality_fit_takes_few_rows_beside_the_wanted_ones(spark):
    known = spark.range(3000, numPartitions=30).withColumnRenamed("id", "doc_id")
    wanted = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(100).collect()
    near = quality._near_first(known, 100)
    assert set(wanted) <= set(near.collect()) and near.count() < 110
    assert quality._near_first(known, 5000).count() == 3000
