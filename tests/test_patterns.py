"""Pattern settings and LIKE matching against direct Python forms."""

import random
import re

import pytest
from pyspark.sql import functions as F

from fleetmetrics.functions.patterns import matches_any, parse_setting, split_setting


def python_parse(setting):
    try:
        return split_setting(setting)
    except ValueError:
        return None


def python_like(text, pattern):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    regex = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pattern.translate(fold))
    return re.fullmatch(regex, text.translate(fold), flags=re.DOTALL) is not None


def test_contract_examples(spark):
    rows = [("  'a%' , 'b,c%' ",), ("'a%',",), ("a%",), ("",), (None,), ("' x '",), ("a, ,b",)]
    got = [r.p for r in spark.createDataFrame(rows, "s string").select(parse_setting(F.col("s")).alias("p")).collect()]
    assert got == [["a%", "b,c%"], None, ["a%"], None, [], [" x "], None]


def test_parse_matches_python_on_random_settings(spark):
    rng = random.Random(7)
    alphabet = "ab%_' ,\\é"
    settings = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    df = spark.createDataFrame([(s,) for s in settings], "s string")
    got = [r.p for r in df.select(parse_setting(F.col("s")).alias("p")).collect()]
    assert got == [python_parse(s) for s in settings]


@pytest.mark.parametrize(
    "text,pattern,expected",
    [
        ("SELECT 1", "select%", True),
        ("select [0-9]", "select [0-9]", True),
        ("select 5", "select [0-9]", False),
        ("a\\xb", "a\\_b", True),
        ("a_b", "a\\_b", False),
        ("É", "é", False),
        ("line one\nline two", "line%two", True),
    ],
)
def test_like_examples(spark, text, pattern, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(matches_any(F.col("t"), [pattern]).alias("m")).first().m is expected


def test_like_matches_python_on_random_texts(spark):
    rng = random.Random(11)
    letters = "aAbB_%\\é É."
    texts = ["".join(rng.choice("aAbB_\\é É.x") for _ in range(rng.randint(0, 6))) for _ in range(150)]
    patterns = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 4))) for _ in range(8)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    cols = [matches_any(F.col("t"), [p]).alias(f"m{i}") for i, p in enumerate(patterns)]
    for text, row in zip(texts, df.select(*cols).collect()):
        for i, p in enumerate(patterns):
            assert row[f"m{i}"] == python_like(text, p), (text, p)


def test_long_settings_and_marks_in_settings(spark):
    settings = [",".join(f"'select {k}, x%'" for k in range(10000)), "'a,b',\u0001,c\u0001x, d'e,f'", "'odd,quote"]
    rows = spark.createDataFrame([(s,) for s in settings], "setting string")
    assert [r[0] for r in rows.select(parse_setting(F.col("setting"))).collect()] == [split_setting(s) for s in settings]
