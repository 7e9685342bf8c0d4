"""The fund stream when it is stopped while it writes, and panels that look at reports before and after."""

from __future__ import annotations

import calendar
import datetime as dt
import shutil
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.compare import same_bag
from tunestar.operators import filings as fl
from tunestar.plans.fundload import TABLES
from tunestar.queries import funds as fund_queries
from tunestar.sources.tables import read_table
from tunestar.streaming import fundstream


def _tables(spark, out):
    tables = {name: spark.read.parquet(f"{out}/{name}") for name in TABLES}
    return {name: df.select(sorted(df.columns)).collect() for name, df in tables.items()}


def test_a_batch_stopped_at_any_write_loses_nothing(spark, sf0001, monkeypatch):
    filings = read_table(spark, sf0001, "fund_filings").persist()
    first, second = filings.where("filing_id % 3 > 0"), filings.where("filing_id % 3 = 0")
    start = tempfile.mkdtemp()
    fundstream.merge_batch(spark, first, start, 0)
    whole = f"{tempfile.mkdtemp()}/out"
    shutil.copytree(start, whole)
    fundstream.merge_batch(spark, second, whole, 1)
    expected = _tables(spark, whole)
    for stop in range(7):
        out = f"{tempfile.mkdtemp()}/out"
        shutil.copytree(start, out)
        calls = iter(range(100))

        def stopping(write):
            def maybe(df, path, *args, **kwargs):
                if next(calls) == stop:
                    # The worst moment: the old files are gone and the new ones are not there yet.
                    shutil.rmtree(path, ignore_errors=True)
                    raise InterruptedError
                write(df, path, *args, **kwargs)
            return maybe
        with monkeypatch.context() as patched:
            for name in ("write_parquet", "write_partitioned"):
                patched.setattr(fundstream, name, stopping(getattr(fundstream, name)))
            with pytest.raises(InterruptedError):
                fundstream.merge_batch(spark, second, out, 1)
        fundstream.merge_batch(spark, second, out, 1)
        if stop < 2:    # no table was touched yet
            got = _tables(spark, out)
            assert all(same_bag(got[n], expected[n]) for n in TABLES)
        else:           # the years of this batch are whole again in the table that lost all its files
            years = {r[0] for r in spark.read.parquet(f"{out}/_merge/batch=1").select("year").distinct().collect()}
            for name in TABLES:
                got, right = (spark.read.parquet(f"{o}/{name}") for o in (out, whole))
                keep = got["year"].isin(years)
                assert same_bag(got.where(keep).select(sorted(got.columns)).collect(), right.where(right["year"].isin(years)).select(sorted(right.columns)).collect())


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_changes_against_plain_snapshots(spark, request, data):
    data_dir = request.getfixturevalue(data)
    held, dates = defaultdict(lambda: defaultdict(int)), defaultdict(set)
    for r in fund_queries.fund_series(spark, data_dir).collect():
        dates[r.series_id].add(r.report_date)
    for r in fund_queries.fund_holdings(spark, data_dir).collect():
        held[r.series_id, r.report_date][r.issuer_name] += r.value or 0
    expected = []
    for series, days in dates.items():
        for before, now in zip(sorted(days), sorted(days)[1:]):
            a, b = held[series, before], held[series, now]
            expected += [(series, now, issuer, before, b.get(issuer), a.get(issuer)) for issuer in {*a, *b}]
    got = fund_queries.holding_changes(spark, data_dir).select("series_id", "report_date", "issuer_name", "previous_date", "value", "previous_value")
    assert same_bag(got.collect(), expected) and expected


def test_text_behind_the_root_is_malformed(spark):
    # Made-up bodies: what may follow a root element, and what may not.
    good = ["<report>x</report>", "<?xml version='1.0'?>\n<!-- a --><report a='1'>x</report>\n<!-- b > --> <?c d?>\n", "<report>x</report >"]
    bad = ["<report>x</report><open>", "<report>x</report>tail", "<report>x</report><report/>", "<report>x"]
    rows = [(i, "S", "N-MFP", dt.date(2012, 1, 31), dt.datetime(2012, 2, 1), b) for i, b in enumerate(good + bad)]
    parsed = fl.parse_filings(spark.createDataFrame(rows, "filing_id long, series_id string, form_type string, report_date date, received_at timestamp, body string"))
    assert {r.filing_id for r in parsed.where("well_formed").collect()} == set(range(len(good)))
    mix = fl.filing_version_mix(parsed).collect()
    assert [(r.year, r.form_type, r.filings, r.malformed) for r in mix] == [(2012, "N-MFP", 7, 4)]
