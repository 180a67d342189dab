"""Growth, windows and spells on small made-up histories, at the edges that stored ones rarely have."""

import math
import os

import pytest
from fleetmetrics.plans import incidents, workload
from fleetmetrics.schemas import SERIES
from tests.histories import backend, cycles, digest, stored


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    return [f for f in (f"{root}/sf0.001", f"{root}/odd") if os.path.isdir(f)]


def found(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_a_restart_shows_in_either_total(spark, scratch):
    root = stored(
        spark, f"{scratch}/h", scrape_log=cycles(100, 200, 300, 400) + cycles(250, digest_ok=False),
        query_digests=[
            digest(100, 10, 1000), digest(200, 15, 1500), digest(200, 15, 1500), digest(250, 1, 1),
            digest(300, 20, 400),  # executions grew, but the time began anew
            digest(400, 4, 900),  # and here the executions did
        ],
    )
    load = workload.query_load_history(spark, root, window_ms=100)
    assert found(load, "window_start", "executions", "time_us") == [(200, 5, 500), (300, 20, 400), (400, 4, 900)]


def test_shares_of_a_window_and_shapes_without_executions(spark, scratch):
    root = stored(
        spark, f"{scratch}/h", scrape_log=cycles(0, 99, 100),
        query_digests=[
            digest(at, n, us, digest=d, text=t)
            for d, t, rows in (
                ("0xA", "a", [(0, 1, 0), (99, 2, 30)]),
                ("0xB", None, [(0, 1, 0), (99, 4, 90)]),
                ("0xC", "c", [(0, 5, 5), (99, 5, 5)]),
                ("0xD", "d", [(99, 1, 1), (100, 2, 1)]),
            )
            for at, n, us in rows
        ],
    )
    load = workload.query_load_history(spark, root, window_ms=100)
    assert found(load, "window_start", "digest", "digest_text", "mean_time_us", "time_share") == [
        (0, "0xA", "a", 30.0, 0.25), (0, "0xB", None, 30.0, 0.75), (100, "0xD", "d", 0.0, None),
    ]


def test_suspects_ran_after_the_start_and_up_to_the_end_of_the_minute(spark, scratch):
    seen = [60000, 70000, 70001, 130000, 130001]
    root = stored(
        spark, f"{scratch}/h", scrape_log=cycles(*seen),
        conn_pool=[
            backend(at, "SHUNNED" if at == 130000 else "ONLINE", host=host) for at in seen for host in ("a", "b")
        ],
        # Each shape runs once, just before the cycle in its name.
        query_digests=[
            digest(at, 1 + (at >= ran), 10 * (1 + (at >= ran)), digest=f"ran {ran}", hostgroup=group)
            for at in seen for ran in seen[1:] for group in (1, 2)
        ],
    )
    got = workload.shun_suspects(spark, root)
    assert found(got, "srv_host", "hostgroup", "scrape_id", "rank", "digest", "executions", "time_us") == [
        (host, 1, 130000, rank, name, 1, 10) for host in "ab" for rank, name in ((1, "ran 130000"), (2, "ran 70001"))
    ]


def test_the_last_minutes_end_at_each_proxys_own_clock(spark, scratch):
    steps = [(0, 10, 0), (100, 20, 100), (200, 30, 300)]
    root = stored(
        spark, f"{scratch}/h",
        scrape_log=cycles(0, 100, 200) + cycles(9000, 9100, 9200, instance="q") + cycles(9300, instance="q", digest_ok=None),
        query_digests=[digest(a, n, us) for a, n, us in steps] + [digest(9000 + a, n, us, instance="q") for a, n, us in steps],
    )
    shift = workload.query_latency_shift(spark, root, window_ms=100)
    assert found(shift, "instance", "recent_executions", "earlier_executions", "recent_mean_us", "earlier_mean_us", "ratio") == [
        ("p", 10, 10, 20.0, 10.0, 2.0), ("q", 10, 10, 20.0, 10.0, 2.0),
    ]


def test_a_gap_in_collection_is_no_surge(spark, scratch):
    seconds = [0, 60, 120, 180, 600, 660]
    totals = {"steady": [0, 60, 120, 180, 600, 660], "sudden": [0, 1, 1, 1, 1, 900]}
    root = stored(
        spark, f"{scratch}/h", scrape_log=cycles(*(1000 * s for s in seconds)),
        query_digests=[digest(1000 * s, n, n, digest=d) for d, counts in totals.items() for s, n in zip(seconds, counts)],
    )
    surges = workload.query_surges(spark, root, least=50)
    assert found(surges, "window_start", "digest", "executions", "usual_rate") == [(660000, "sudden", 899, 0.0)]


def test_cycles_without_rows_neither_split_nor_extend_an_outage(spark, scratch):
    root = stored(
        spark, f"{scratch}/h", scrape_log=cycles(1, 2, 3, 4, 5, 6, 7),
        conn_pool=[
            backend(1, "ONLINE"), backend(2, "SHUNNED"), backend(2, "OFFLINE_HARD", host="b"), backend(4, "SHUNNED", host="c"),
            backend(5, "SHUNNED"), backend(5, "ONLINE", host="b"), backend(6, "online"), backend(6, "online"),
            backend(3, "ONLINE", hostgroup=2),
        ],
    )
    got = incidents.hostgroup_outages(spark, root)
    assert found(got, "hostgroup", "first_scrape_id", "last_scrape_id", "cycles", "backends", "recovered_scrape_id") == [
        (1, 2, 4, 2, 3, 5), (1, 6, 6, 1, 1, None)
    ]


def test_alerts_need_their_time(spark, scratch):
    up = {0: True, 10: False, 20: False, 31: False, 40: True, 50: False, 65: False}
    root = stored(spark, f"{scratch}/h", scrape_log=[c for at, ok in up.items() for c in cycles(at, connect_ok=ok)])
    got = incidents.alert_history(spark, root, "x", [("down", "x_up", "<", 1, 20), ("never", "x_up", ">", 1, 0), ("up", "x_up", ">", 0, 0)])
    names = ["alert", "first_scrape_id", "fired_scrape_id", "last_scrape_id", "resolved_scrape_id", "worst_value"]
    assert sorted(found(got, *names)) == [("down", 10, 31, 31, 40, 0.0), ("up", 0, 0, 0, 10, 1.0), ("up", 40, 40, 40, 50, 1.0)]


def check_windows(got, windows):
    rows = {tuple(r[c] for c in [*SERIES, "window_start"]): r for r in got.collect()}
    assert rows.keys() == windows.keys()
    for key, seen in windows.items():
        row, numbers = rows[key], [v for _, v in seen]
        assert (row.samples, row.min_value, row.max_value) == (len(seen), min(numbers), max(numbers))
        assert (row.last_scrape_id, row.last_value) == seen[-1]
        assert math.isclose(row.mean_value, math.fsum(numbers) / len(numbers), rel_tol=1e-12)
