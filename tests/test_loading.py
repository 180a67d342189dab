"""Loading snapshot files of each supported format gives the rows the Parquet tables hold."""

import pytest
from fleetmetrics.schemas import TABLES
from fleetmetrics.sources.jdbc import append_changed_map


def test_a_map_is_stored_again_only_when_it_changed(spark, scratch):
    def read(scrape_id, *pairs, instance="p"):
        rows = [(instance, scrape_id, w, r, "read_only", c) for w, r, c in pairs]
        return append_changed_map(spark.createDataFrame(rows, TABLES["repl_hostgroups"]), scratch)

    assert read(1, (1, 2, "a"), (3, 4, None))
    assert not read(2, (3, 4, None), (1, 2, "a"))
    assert read(2, (3, 4, None), instance="q")
    assert read(3, (1, 2, "a"))
    assert not read(4, (1, 2, "a"))
    assert read(5, (1, 2, "a"), (1, 2, "a"))
    stored = spark.read.parquet(f"{scratch}/repl_hostgroups.parquet").select("instance", "scrape_id").distinct()
    assert sorted(map(tuple, stored.collect())) == [("p", 1), ("p", 3), ("p", 5), ("q", 2)]
