"""Reading SQL texts: normal form, kind and tables, and the jobs that use them."""

import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetmetrics.functions.statements import normal_form, statement_kind, tables_used

LATEST = """
    WITH l AS (SELECT instance, MAX(scrape_id) AS scrape_id FROM scrape_log
               WHERE connect_ok AND pool_ok AND digest_ok GROUP BY instance)
    SELECT DISTINCT d.* FROM query_digests d JOIN l USING (instance, scrape_id)"""


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    return [f for f in (f"{root}/sf0.001", f"{root}/odd") if os.path.isdir(f)]


def plain_form(text: str) -> str:
    text = re.sub(r"/\*.*?\*/", " ", text, flags=re.S)
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    text = re.sub("[\t-\r ]+", " ", text).strip(" ")
    text = re.sub(" ?([(),=<>]) ?", r"\1", text)
    return re.sub(r"\?(,\?)+", "?", text)


def plain_kind(text: str | None) -> str | None:
    rest = text or ""
    while found := re.match(r"[\t-\r ]+|/\*.*?\*/", rest, flags=re.S):
        rest = rest[found.end():]
    first = (re.search(r"\w+", rest) or [""])[0].lower()
    words = " ".join(re.findall(r"\w+|[^\w\s]", (text or "").lower()))
    if first in ("insert", "update", "delete", "replace") or (first == "select" and re.search(r"\bfor update\b", words)):
        return "write"
    if first == "select" and not re.search(r"\bfor share\b|\block in share mode\b", words):
        return "read"
    return None


def applied(spark, texts, expression):
    rows = spark.createDataFrame(list(enumerate(texts)), "at int, text string")
    return [r[1] for r in sorted(rows.select("at", expression(F.col("text"))).collect())]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(st.sampled_from(
    ["/*", "*/", "*", "/", " ", "\t", "\n", "\x0b", " ", "\u0085", "?", ",", "(", ")", "=", "<", ">", "A", "É", "select", "ß"]
), max_size=30).map("".join), min_size=100, max_size=300))
def test_normal_form_of_random_texts(spark, texts):
    assert applied(spark, texts, normal_form) == [plain_form(t) for t in texts]


def test_kinds(spark):
    kinds = {
        "SELECT a FROM t": "read",
        " /* x */\n/**/ select 1": "read",
        "/* open select": None,
        "SELECT a FROM t FOR\n UPDATE": "write",
        "select a from t for updates": "read",
        "SELECT a FROM t FOR SHARE": None,
        "SELECT a FROM t LOCK IN\tSHARE MODE": None,
        "/* update */ SELECT a FROM t": "read",
        "Replace INTO t VALUES (?)": "write",
        "selects": None,
        "COMMIT": None,
        "": None,
        None: None,
    }
    assert applied(spark, list(kinds), statement_kind) == list(kinds.values())


# Invented statements with the tables they read and write.
STATEMENTS = [
    ("SELECT a.x, b.y FROM orders a JOIN carts AS b ON a.id = b.order_id WHERE a.x = ?", ["orders", "carts"], []),
    ("SELECT x FROM a, b AS c, d WHERE a.x = c.y ORDER BY a.x, c.y", ["a", "b", "d"], []),
    ("SELECT x FROM a JOIN b ON a.i = b.i, c LEFT OUTER JOIN d USING (i, j)", ["a", "b", "c", "d"], []),
    ("SELECT (SELECT MAX(i) FROM s) m FROM (SELECT i, j FROM t WHERE j IN (SELECT j FROM u)) v", ["s", "t", "u"], []),
    ("SELECT EXTRACT(YEAR FROM made), TRIM(BOTH ? FROM n) FROM orders", ["orders"], []),
    ("select `from`, `a b` from `my db` . `Order Items` x", ["`my db` . `Order Items`"], []),
    ("SELECT x /* FROM hidden */ FROM t -- JOIN gone\n JOIN u # , v\n WHERE x = 'FROM w'", ["t", "u"], []),
    ("INSERT INTO shop.orders (a, b) VALUES (?, ?), (?, ?) ON DUPLICATE KEY UPDATE a = VALUES(a)", [], ["shop.orders"]),
    ("INSERT IGNORE INTO t (a) SELECT a FROM u JOIN v ON u.a = v.a", ["u", "v"], ["t"]),
    ("REPLACE t SET a = ?, b = ?", [], ["t"]),
    ("UPDATE a JOIN b ON a.i = b.i SET a.x = ?, b.y = ? WHERE a.i IN (SELECT i FROM c)", ["c"], ["a", "b"]),
    ("UPDATE LOW_PRIORITY kunden_übersicht SET x = REPLACE(x, ?, ?) WHERE i = ?", [], ["kunden_übersicht"]),
    ("DELETE FROM t WHERE i = ? LIMIT ?", [], ["t"]),
    ("DELETE x FROM t AS x JOIN u ON x.i = u.i", [], ["t", "u"]),
    ("SELECT x FROM t WHERE i = ? FOR UPDATE", ["t"], []),
    ("WITH recent AS (SELECT i FROM t), r2 (i) AS (SELECT i FROM recent) SELECT i FROM r2 JOIN u ON r2.i = u.i", ["t", "u"], []),
    ("(SELECT i FROM a) UNION ALL (SELECT i FROM b) ORDER BY i", ["a", "b"], []),
    ("SELECT a FROM t1 UNION SELECT a FROM t2", ["t1", "t2"], []),
    ("SELECT x FROM (a JOIN b ON a.i = b.i) JOIN c ON c.i = a.i", ["a", "b", "c"], []),
    ("SELECT ? FROM DUAL", [], []),
    ("SELECT 注文 FROM 注文履歴", ["注文履歴"], []),
    ("TRUNCATE TABLE t", [], ["t"]),
    ("DROP TABLE IF EXISTS t", [], ["t"]),
    ("SHOW COLUMNS FROM t", [], []),
    ("BEGIN", [], []),
    ("", [], []),
]


def test_tables_of_labelled_statements(spark):
    found = applied(spark, [s for s, _, _ in STATEMENTS], tables_used)
    for (text, reads, writes), uses in zip(STATEMENTS, found, strict=True):
        assert [u["name"] for u in uses if u["access"] == "read"] == reads, text
        assert [u["name"] for u in uses if u["access"] == "write"] == writes, text


def test_tables_of_a_long_statement(spark):
    joins = " ".join(f"JOIN t{i} ON t{i}.id = t0.id AND t{i}.x IN (?,?,?)" for i in range(1, 150))
    (uses,) = applied(spark, [f"SELECT * FROM t0 {joins}"], tables_used)
    assert [u["name"] for u in uses] == [f"t{i}" for i in range(150)]
