"""Shredded fund tables against a plain per-document parser written independently here."""

from __future__ import annotations

import datetime as dt
import xml.etree.ElementTree as ET
from decimal import Decimal

import pytest

from tunestar.operators import filings as fl
from tunestar.sources.tables import read_table


def _text(el, path):
    if el is None:
        return None
    if path.startswith("@"):
        return el.get(path[1:])
    node = el.find(path)
    return None if node is None else node.text


def _amount(s):
    return None if s is None else Decimal(s.replace(",", "")).quantize(Decimal("0.01"))


def brute_force(rows):
    """Parse each body with ElementTree and keep the latest usable report per key."""
    layouts = {lay.form: lay for lay in fl.FORM_LAYOUTS}
    best = {}
    for r in rows:
        lay = layouts.get(r.form_type.replace("/A", ""))
        try:
            root = ET.fromstring(r.body)
        except ET.ParseError:
            continue
        series = root.find(lay.series_path) if lay.series_path else root
        sid, period = _text(series, lay.series_id), _text(series, lay.period)
        if sid is None or period is None:
            continue
        fmt = "%m/%d/%Y" if lay.period_format == "MM/dd/yyyy" else "%Y-%m-%d"
        date = dt.datetime.strptime(period, fmt).date()
        key = (sid, date)
        rank = (r.received_at, r.filing_id)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, lay, series, r)
    series_rows, holdings, collateral = set(), set(), set()
    for (sid, date), (_, lay, series, r) in best.items():
        series_rows.add((sid, date, _text(series, lay.series_name), _amount(_text(series, lay.net_assets)),
                         lay.form, r.filing_id))
        for c in series.findall(lay.class_path):
            cid = _text(c, lay.class_id)
            for h in c.findall(lay.holding_path):
                num = int(_text(h, lay.issuer_number))
                y = _text(h, lay.holding_yield) if lay.holding_yield else None
                holdings.add((cid, date, num, sid, _text(h, lay.issuer_name),
                               _text(h, lay.category) if lay.category else None,
                               _amount(_text(h, lay.value)), None if y is None else float(y)))
                items = h.findall(lay.collateral_path) if lay.collateral_path else []
                if items:
                    collateral.add((cid, date, num, len(items),
                                    sum(_amount(_text(i, lay.collateral_principal)) for i in items),
                                    sum(_amount(_text(i, lay.collateral_value)) for i in items)))
    return series_rows, holdings, collateral


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_tables_match_plain_parser(spark, request, data):
    filings = read_table(spark, request.getfixturevalue(data), "fund_filings")
    exp_series, exp_holdings, exp_collateral = brute_force(filings.collect())
    reports = fl.winning_reports(fl.parse_filings(filings))
    got_series = {(r.series_id, r.report_date, r.series_name, r.net_assets, r.form, r.filing_id)
                  for r in fl.series_table(reports).collect()}
    got_holdings = {(r.class_id, r.report_date, r.issuer_number, r.series_id, r.issuer_name, r.category,
                     r.value, r["yield"]) for r in fl.holdings_table(reports).collect()}
    got_collateral = {(r.class_id, r.report_date, r.issuer_number, r.items, r.principal, r.value)
                      for r in fl.collateral_table(reports).collect()}
    assert got_series == exp_series
    assert got_holdings == exp_holdings
    assert got_collateral == exp_collateral
    assert fl.holdings_table(reports).count() == len(exp_holdings)


def test_malformed_bodies_are_quarantined(spark, sf0001):
    filings = read_table(spark, sf0001, "fund_filings")
    bad = set()
    for r in filings.collect():
        try:
            ET.fromstring(r.body)
        except ET.ParseError:
            bad.add(r.filing_id)
    got = {r.filing_id for r in fl.quarantine(fl.parse_filings(filings)).collect()}
    assert bad <= got


def test_custom_layout_shreds_a_new_version(spark):
    from tunestar.queries.funds import FUTURE_LAYOUT
    # A made-up report in a hypothetical future form version, for this test only.
    body = ('<?xml version="1.0"?><mmfReport form="N-MFP3"><fund seriesId="S9"><fundName>Test Fund</fundName>'
            '<periodEnd>2021-01-31</periodEnd><totalNetAssets>1,000.50</totalNetAssets>'
            '<shareClass classId="C9"><classNetAssets>900.25</classNetAssets><sevenDayNetYield>0.01</sevenDayNetYield>'
            '<security><issuerId>7</issuerId><issuerName>Acme</issuerName><assetCategory>Treasury Debt</assetCategory>'
            '<marketValue>500.10</marketValue><securityYield>0.02</securityYield>'
            '<collateral><issuerName>T</issuerName><principalAmount>10</principalAmount>'
            '<collateralValue>9.5</collateralValue></collateral></security></shareClass></fund></mmfReport>')
    import datetime as dt
    filings = spark.createDataFrame(
        [(1, "S9", "N-MFP3", dt.date(2021, 1, 31), dt.datetime(2021, 2, 3), body)],
        "filing_id bigint, series_id string, form_type string, report_date date, received_at timestamp, body string")
    layouts = fl.FORM_LAYOUTS + (FUTURE_LAYOUT,)
    reports = fl.winning_reports(fl.parse_filings(filings, layouts))
    s = fl.series_table(reports).collect()[0]
    assert (s.series_id, str(s.report_date), s.series_name, str(s.net_assets), s.form) == \
        ("S9", "2021-01-31", "Test Fund", "1000.50", "N-MFP3")
    h = fl.holdings_table(reports).collect()[0]
    assert (h.class_id, h.issuer_number, h.issuer_name, h.category, str(h.value), h["yield"]) == \
        ("C9", 7, "Acme", "Treasury Debt", "500.10", 0.02)
    c = fl.collateral_table(reports).collect()[0]
    assert (c.items, str(c.principal), str(c.value)) == (1, "10.00", "9.50")
    # Without the new layout the filing is set aside as an unknown version.
    assert [r.reason for r in fl.quarantine(fl.parse_filings(filings)).collect()] == ["unknown form version"]
