"""The per-instance top queries against a direct Python computation.

DuckDB gives the gated, labelled digest rows; Python applies each instance's own
pattern settings, groups, ranks and sets aside groups holding a NULL.
"""

import os
import re
from collections import defaultdict

import duckdb
import pytest

from fleetmetrics.functions.patterns import split_setting
from fleetmetrics.plans import digests
from fleetmetrics.schemas import TABLES
from tests.comparing import rows_of, tuples_of

LABELLED_ROWS = """
WITH d AS (
    SELECT DISTINCT d.* FROM query_digests d
    WHERE EXISTS (SELECT 1 FROM scrape_log s WHERE s.instance = d.instance AND s.scrape_id = d.scrape_id
                  AND s.connect_ok AND s.pool_ok AND s.digest_ok)
),
v AS (
    SELECT d.*, (SELECT MAX(r.scrape_id) FROM repl_hostgroups r
                 WHERE r.instance = d.instance AND r.scrape_id <= d.scrape_id) AS version
    FROM d
)
SELECT v.instance, v.scrape_id, COALESCE(r.comment, CAST(v.hostgroup AS VARCHAR)) AS label, v.schemaname,
       v.digest, v.digest_text, v.count_star, v.min_time, v.max_time
FROM v LEFT JOIN repl_hostgroups r
  ON r.instance = v.instance AND r.scrape_id = v.version
 AND (r.writer_hostgroup = v.hostgroup OR r.reader_hostgroup = v.hostgroup)
"""


def _like(text, pattern):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    regex = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pattern.translate(fold))
    return re.fullmatch(regex, text.translate(fold), flags=re.DOTALL) is not None


def _settings(con):
    out = {}
    for instance, inc, exc in con.execute(
        "SELECT instance, include_query_pattern, exclude_query_pattern FROM exporter_config"
    ).fetchall():
        try:
            out[instance] = (split_setting(inc), split_setting(exc))
        except ValueError:
            out[instance] = None
    return out


def _keep(text, include, exclude):
    if text is None:
        return not include and not exclude
    if include and not any(_like(text, p) for p in include):
        return False
    return not any(_like(text, p) for p in exclude)


def _sort_text(value):
    return (value is None, value.encode("utf-8") if value is not None else b"")


def expected_top(folder, by_member=False, k=10):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    settings = _settings(con)
    groups = defaultdict(list)
    for inst, sid, label, schema, digest, text, count, mn, mx in con.execute(LABELLED_ROWS).fetchall():
        patterns = settings.get(inst, ([], []))
        if patterns is None or not _keep(text, *patterns):
            continue
        groups[(inst, sid, label, schema, digest, text)].append((count, mn, mx))
    cycles = defaultdict(list)
    for (inst, sid, label, schema, digest, text), members in groups.items():
        counts = [m[0] for m in members if m[0] is not None]
        mins = [m[1] for m in members if m[1] is not None]
        maxs = [m[2] for m in members if m[2] is not None]
        row = {
            "instance": inst, "scrape_id": sid, "hostgroup": label, "schemaname": schema, "digest": digest,
            "digest_text": text, "count_star": sum(counts) if counts else None,
            "min_time": min(mins) if mins else None, "max_time": max(maxs) if maxs else None,
        }
        if by_member:
            best = max(members, key=lambda m: (m[2] is not None, m[2] or 0, m[0] is not None, m[0] or 0))
            row["sort_count"] = best[0]
        cycles[(inst, sid)].append(row)
    out = []
    key_col = "sort_count" if by_member else "count_star"
    for rows in cycles.values():
        rows.sort(
            key=lambda r: (
                r[key_col] is None, -(r[key_col] or 0),
                *[_sort_text(r[c]) for c in ("hostgroup", "schemaname", "digest", "digest_text")],
            )
        )
        for rank, row in enumerate(rows[:k], start=1):
            if all(row[c] is not None for c in ("digest_text", "count_star", "min_time", "max_time")):
                out.append({**row, "rank": rank})
    return out


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    return [f for f in (f"{root}/sf0.001", f"{root}/odd") if os.path.isdir(f)]


@pytest.mark.parametrize("folder", _folders())
def test_top_queries_match_direct_computation(spark, folder):
    got = digests.digest_top_queries(spark, folder)
    assert rows_of(got, got.columns) == tuples_of(expected_top(folder), got.columns)


@pytest.mark.parametrize("folder", _folders())
def test_top_queries_by_member_match_direct_computation(spark, folder):
    got = digests.digest_top_queries_by_member(spark, folder)
    assert rows_of(got, got.columns) == tuples_of(expected_top(folder, by_member=True), got.columns)
