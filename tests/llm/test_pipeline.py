"""The corpus pipeline stage by stage on odd rows. All texts are invented for the tests."""

import random

import pytest

import corpus_pipeline as pipeline

EXTRA = ["gone", "row_key", "component_id", "fingerprint", "ids", "piece", "score", "words", "quality"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(
    f"`{c}` string" for c in EXTRA)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    pick = random.Random(3)
    fine, poor = ([f"{stem}{end}" for stem in stems for end in "aeiouklmnrst"] for stems in (
        ["river", "stone", "amber", "field", "quiet", "north"] * 4, ["click", "cheap", "prize", "deals", "winxx"] * 4))
    good, bad = ([" ".join(pick.choices(words, k=80)) for _ in range(30)] for words in (fine, poor))
    long = " ".join(pick.choices(fine, k=20_000))
    secret = " ".join(f"north{i}" for i in range(20))
    texts = [t for pair in zip(good, bad) for t in pair]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(0, texts[0]), (0, texts[0]), (100, texts[0]), (101, None), (102, ""), (None, "no id here"),
             (103, long), (104, f"{good[3][:200]} {secret} {good[4][:200]}")]
    spark.createDataFrame([(i, t, None, "s", len(t or ""), *["x"] * len(EXTRA)) for i, t in rows], SCHEMA) \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(60)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q", secret), (None, None)], "item_id string, text string") \
        .write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_columns_and_good_rows(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = {}
    for name, stage in pipeline.STAGES[:-1]:
        out = stage(spark, docs, root)
        assert out.columns == docs.columns
        docs = spark.createDataFrame(out.collect(), out.schema)
        kept[name] = [r.doc_id for r in docs.collect()]
    assert {i for i in kept["quality"] if i is not None and i < 60} == set(range(0, 60, 2))
    # Row 100 copies row 0, so it has lost its only line and is an empty text like 101 and 102.
    assert kept["near-duplicates"].count(0) == 1 and len({100, 101, 102} & set(kept["near-duplicates"])) == 1
    assert 104 not in kept["benchmark passages"] and 103 in kept["benchmark passages"]
    packed = pipeline.pack_sequences(spark, docs, root).collect()
    assert {r.doc_id for r in packed} == set(kept["benchmark passages"])
    assert len({(r.doc_id, r.piece) for r in packed}) == len(packed)


def test_every_stage_takes_an_empty_table(spark, root):
    none = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES:
        assert stage(spark, none, root).count() == 0
