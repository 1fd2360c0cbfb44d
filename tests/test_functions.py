"""Column expressions: tag decoding, genre splitting, answer validation, hash buckets."""

from pyspark.sql import functions as F

from lodestar.functions.answers import validate_answer
from lodestar.functions.hashing import md5_bucket
from lodestar.functions.text import decode_tags, split_genres
from lodestar.operators.photos import text_is_int


def _one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i INT, v {typ}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_decode_tags_cases(spark):
    # Tag texts made up for the test, including deliberately broken escapes.
    got = _one_col(
        spark,
        ["a+b%2Cc", "a%2Bb", "a,,b,", ",a", "", None, ",,", "%zz", "x%2", "caf%C3%A9", "%", "a%+1"],
        decode_tags,
    )
    assert got == [
        ["a b", "c"],
        ["a+b"],
        ["a", "", "b"],
        ["", "a"],
        [""],
        [""],
        [],
        None,
        None,
        ["café"],
        None,
        None,
    ]


def test_decode_keeps_case_spaces_and_inner_empties(spark):
    got = _one_col(spark, ["A,a,+a,a+", "%2C%2C", "x,%2C"], decode_tags)
    assert got == [["A", "a", " a", "a "], [], ["x"]]


def test_split_genres(spark):
    got = _one_col(spark, ["A|B", "A|B|", "(no genres listed)", "|A", "a||b||", "", "||"], split_genres)
    assert got == [["A", "B"], ["A", "B"], ["(no genres listed)"], ["", "A"], ["a", "", "b"], [""], []]


def test_validate_answer(spark):
    # Typed answers made up for the test, including malformed ones.
    answers = ["0", "5", "+3", "-0", "05", "6", "-1", "10", "3.5", "0.0", "abc", "", " 3", "4 ", None,
               "٣", "５", "+-3", "99999999999999999999", "3 "]
    got = _one_col(spark, answers, lambda c: validate_answer(c))
    pairs = [(r["value"], r["reason"]) for r in got]
    assert pairs == [
        (0, None), (5, None), (3, None), (0, None), (5, None),
        (None, "out_of_range"), (None, "out_of_range"), (None, "out_of_range"),
        (None, "not_integer"), (None, "not_integer"), (None, "not_integer"), (None, "not_integer"),
        (None, "not_integer"), (None, "not_integer"), (None, "missing"),
        (3, None), (5, None), (None, "not_integer"), (None, "out_of_range"), (None, "not_integer"),
    ]


def test_text_is_int(spark):
    got = _one_col(spark, ["1", "0", "x", None, " 1", "1.0", "true", "+1", " 0"], lambda c: text_is_int(c, 1))
    assert got == [True, False, False, False, True, False, False, True, False]


def test_md5_bucket_is_partitioning_independent(spark):
    rows = [(u, i) for u in range(40) for i in range(25)]
    df = spark.createDataFrame(rows, "user_id INT, item_id INT")
    b1 = {(r[0], r[1]): r[2] for r in df.repartition(1).select("user_id", "item_id", md5_bucket(18, "user_id", "item_id")).collect()}
    b7 = {(r[0], r[1]): r[2] for r in df.repartition(7).select("user_id", "item_id", md5_bucket(18, "user_id", "item_id")).collect()}
    assert b1 == b7
    assert all(0 <= v < 100 for v in b1.values())
    # Known value: hex prefix of md5('18:1:2') read as an integer, modulo 100.
    import hashlib

    want = int(hashlib.md5(b"18:1:2").hexdigest()[:8], 16) % 100
    assert b1[(1, 2)] == want


def test_strict_decoding_fails_on_bad_escape(spark):
    import pytest

    df = spark.createDataFrame([("ok%2Cfine",)], "v STRING")
    assert df.select(decode_tags(F.col("v"), strict=True)).first()[0] == ["ok", "fine"]
    bad = spark.createDataFrame([("bad%zz",)], "v STRING")
    with pytest.raises(Exception):
        bad.select(decode_tags(F.col("v"), strict=True)).collect()


def test_fingerprint_changes_with_content(spark):
    from lodestar.session import fingerprint

    a = spark.createDataFrame([(1, "x"), (2, "y")], "k INT, v STRING")
    b = spark.createDataFrame([(2, "y"), (1, "x")], "k INT, v STRING").repartition(3)
    c = spark.createDataFrame([(1, "x"), (2, "z")], "k INT, v STRING")
    assert fingerprint(a) == fingerprint(b) != fingerprint(c)
