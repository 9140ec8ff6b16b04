import random

from tillroll.functions import text


def test_fold_ignores_case_accents_and_trailing_blanks(spark):
    # Made-up label spellings.
    pairs = [("Dölá Vánø", "dola vano"), ("COMPLETED  ", "completed"), ("Straße", "strasse"),
             ("Łódź", "lodz"), ("Æsir", "aesir"), ("  lead", "  lead")]
    df = spark.createDataFrame(pairs, "raw string, expected string")
    got = df.select(text.fold("raw").alias("k"), "expected").collect()
    assert all(r.k == r.expected for r in got)


def test_shown_spelling_prefers_frequency_then_binary_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("B",), ("A",)], "x string")
    assert df.agg(text.shown("x")).collect()[0][0] == "A"
    df2 = spark.createDataFrame([("b",), ("b",), ("A",)], "x string")
    assert df2.agg(text.shown("x")).collect()[0][0] == "b"
