"""One made-up proxy with three cycles, whose reports, series and text export are worked out by hand.

The second cycle's digest stage fails and the third one's pool stage does.
"""

import pytest

from fleetmetrics.operators.metrics import metric_catalog
from fleetmetrics.plans import config, digests, metrics
from fleetmetrics.schemas import POOL_COUNTERS
from tests.histories import backend, cycles, digest, stored


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    pairs = [(10, 20, "main"), (30, 30, "solo"), (40, 41, None), (50, 51, ""), (60, 61, "dup"), (62, 61, "dup"), (63, 61, "alt")]
    backends = [
        (1, 1, 10, "db1", "ONLINE", 100), (1, 2, 20, "db1", "ONLINE", 200), (1, 3, 30, "db2", "ONLINE", 300),
        (1, 4, 41, "db3", "ONLINE", 400), (1, 5, 50, "db4", "ONLINE", 500), (1, 6, 99, "db5", "ONLINE", 600),
        (2, 1, 30, "db2", "SHUNNED", 700), (2, 2, 41, "db3", "ONLINE", 0), (3, 1, 99, "db5", "ONLINE", 800),
    ]
    shapes = [
        (1, 10, "shop", "d1", "SELECT a FROM t WHERE id=?", 60, 5, 90), (1, 20, "shop", "d1", "SELECT a FROM t WHERE id=?", 50, 3, 70),
        (1, 30, "shop", "d2", "select b,c from u", 100, 7, 40), (1, 61, "shop", "d3", "UPDATE t SET a=?", 20, 9, 30),
        (1, 99, "crm", "d4", "BEGIN", 5, 1, 2), (1, 41, "crm", "d5", "select [0-9]", 5, 2, 4),
        (2, 10, "shop", "d1", "SELECT a FROM t WHERE id=?", 999, 1, 999),
    ]
    return stored(
        spark, str(tmp_path_factory.mktemp("small") / "history"),
        scrape_log=cycles(1) + cycles(2, digest_ok=False) + cycles(3, pool_ok=False, digest_ok=None),
        repl_hostgroups=[
            {"instance": "p", "scrape_id": 1, "writer_hostgroup": w, "reader_hostgroup": r, "check_type": "read_only", "comment": c}
            for w, r, c in pairs
        ],
        conn_pool=[
            backend(at, status, hostgroup=group, host=host, **{c: n + k for k, c in enumerate(POOL_COUNTERS, 1)}) | {"row_seq": seq}
            for at, seq, group, host, status, n in backends
        ],
        query_digests=[
            digest(at, count, 0, hostgroup=group, schema=schema, digest=name, text=text) | {"min_time": low, "max_time": high}
            for at, group, schema, name, text, count, low, high in shapes
        ],
        exporter_config=[{"instance": "q", "include_query_pattern": "'a', ,'b'"}, {"instance": "r", "exclude_query_pattern": "'a'"}],
    )


def test_both_rankings(spark, root):
    top = {(r.hostgroup, r.digest): (r["count_star"], r.min_time, r.max_time, r["rank"]) for r in digests.digest_top_queries(spark, root).collect()}
    assert top == {
        ("main", "d1"): (110, 3, 90, 1), ("solo", "d2"): (100, 7, 40, 2), ("dup", "d3"): (40, 9, 30, 3),
        ("alt", "d3"): (20, 9, 30, 4), ("41", "d5"): (5, 2, 4, 5), ("99", "d4"): (5, 1, 2, 6),
    }
    ranked = digests.digest_top_queries_by_member(spark, root).orderBy("rank").select("hostgroup").collect()
    assert [r.hostgroup for r in ranked] == ["solo", "main", "alt", "dup", "41", "99"]


def test_current_series(spark, root):
    current = metrics.current_metrics(spark, root).collect()
    assert len(current) == 67
    assert {r.value for r in current if r.metric == "proxysql_up"} == {0.0}
    used = {(r.hostgroup, r.srv_host, r.status, r.value) for r in current if r.metric == "proxysql_conn_used"}
    assert used == {
        ("main", "db1", "ONLINE", 201), ("solo", "db2", "ONLINE", 301), ("solo", "db2", "SHUNNED", 701),
        ("41", "db3", "ONLINE", 1), ("", "db4", "ONLINE", 501), ("99", "db5", "ONLINE", 601),
    }


def test_text_export_describes_every_family(spark, root):
    lines = metrics.exposition_export(spark, root).collect()
    assert len(lines) == 91
    families = {r.metric: r for r in metric_catalog(spark).collect()}
    assert len(families) == 12
    heads = {(r.metric, r.kind): r.line for r in lines if r.kind < 2}
    assert len(heads) == 24
    for name, family in families.items():
        assert heads[name, 0] == f"# HELP {name} {family.help}" and family.help
        assert heads[name, 1] == f"# TYPE {name} gauge"
    assert 'proxysql_conn_free{hostgroup="41",srv_host="db3",srv_port="3306",status="ONLINE"} 2' in {r.line for r in lines}


def test_settings_that_do_not_parse_are_listed(spark, root):
    (row,) = config.invalid_settings(spark, root).collect()
    assert (row.instance, row.include_query_pattern) == ("q", "'a', ,'b'")


def test_groups_with_a_missing_value_are_set_aside(spark, scratch):
    rows = [digest(1, 9, 0, digest="d1", text=None), digest(1, None, 0, digest="d2"), digest(1, 5, 0, digest="d3")]
    root = stored(spark, f"{scratch}/h", scrape_log=cycles(1), query_digests=[r | {"min_time": 1, "max_time": 2} for r in rows])
    aside = digests.set_aside_top_queries(spark, root).collect()
    assert {(r.digest, r["rank"]) for r in aside} == {("d1", 1), ("d2", 3)}
    assert [(r.digest, r["rank"]) for r in digests.digest_top_queries(spark, root).collect()] == [("d3", 2)]
