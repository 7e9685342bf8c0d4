"""Fund research panels against plain Python over the fund tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tests.compare import same_bag
from tunestar.operators.quality import held_by_some
from tunestar.queries import funds, loads
from tunestar.queries import star as star_queries
from tunestar.sources.tables import read_table


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_collateral_covers_holdings(spark, request, data):
    data_dir = request.getfixturevalue(data)
    key = lambda r: (r.class_id, r.report_date, r.issuer_number)
    collateral = {key(r): r.value for r in funds.fund_collateral(spark, data_dir).collect()}
    rows = defaultdict(lambda: [0, 0, 0, 0])
    for h in funds.fund_holdings(spark, data_dir).collect():
        if key(h) in collateral:
            own = rows[h.series_id, h.report_date]
            for i, x in enumerate((1, h.value, collateral[key(h)], collateral[key(h)] < h.value)):
                own[i] += x
    assert same_bag(funds.collateral_coverage(spark, data_dir).collect(), [(*k, *v) for k, v in rows.items()]) and rows


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_advisers_are_those_of_the_time(spark, request, data):
    data_dir = request.getfixturevalue(data)
    listing = [r for r in read_table(spark, data_dir, "fund_listing").collect() if r.adviser is not None]
    groups = defaultdict(list)
    for s in funds.fund_series(spark, data_dir).collect():
        known = [(x.snapshot_date, x.adviser) for x in listing if x.series_id == s.series_id and x.snapshot_date <= s.report_date]
        groups[max(known)[1] if known else None, s.report_date].append(s.net_assets)
    total = lambda values: sum(v for v in values if v is not None) if any(v is not None for v in values) else None
    assert same_bag(funds.adviser_assets(spark, data_dir).collect(), [(*k, len(v), total(v)) for k, v in groups.items()])


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_overlap_of_every_two_funds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    held = defaultdict(lambda: defaultdict(float))
    for h in funds.fund_holdings(spark, data_dir).collect():
        if h.issuer_name is not None and h.value is not None:
            held[h.report_date, h.series_id][h.issuer_name] += float(h.value)
    expected = []
    for (day, a), x in held.items():
        for (other, b), y in held.items():
            both = x.keys() & y.keys()
            if day == other and a < b and both and sum(x.values()) and sum(y.values()):
                expected.append((day, a, b, len(both), sum(min(x[i] / sum(x.values()), y[i] / sum(y.values())) for i in both)))
    assert same_bag(funds.fund_overlap(spark, data_dir).collect(), expected)


def test_rows_that_only_some_tables_hold(spark):
    make = lambda rows: spark.createDataFrame(rows, "a int, b int")
    got = held_by_some({"x": make([(1, 1), (1, 1), (2, 2), (None, 3)]), "y": make([(1, 1), (4, 4)]), "z": make([(1, 1), (2, 2)])})
    assert {tuple(r) for r in got.collect()} == {(2, 2, True, False, True), (4, 4, False, True, False)}


def test_differences_of_the_three_facts(spark, sf001):
    seconds = lambda df, session, time: {(r[0], r[1].replace(microsecond=0)) for r in df.select(session, time).collect() if None not in tuple(r)}
    held = [seconds(star_queries.songplays_warehouse(spark, sf001), "session_id", "start_time"),
            seconds(star_queries.songplays_lake(spark, sf001), "session_id", "ts"),
            seconds(star_queries.songplays_hourly(spark, sf001).where("songid IS NOT NULL"), "sessionid", "start_time")]
    expected = [(*m, *(m in h for h in held)) for m in set.union(*held) - set.intersection(*held)]
    assert same_bag(loads.fact_differences(spark, sf001).collect(), expected) and expected
