"""Named fund-filing queries: the four tables, validation reports and research panels.

Each function takes ``(spark, data_dir)``, reads ``fund_filings`` (and
``fund_listing`` where needed) and returns a DataFrame.  Table queries also
write their table partitioned by year to a fresh folder under the session's
shared folder and return it as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunestar.operators import filings as fl
from tunestar.operators import funds
from tunestar.plans.sinks import write_table
from tunestar.session import fresh_dir
from tunestar.sources.tables import read_table


def _filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fund_filings")


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning parsed reports, one per (series_id, report_date)."""
    return fl.winning_reports(fl.parse_filings(_filings(spark, data_dir)))


def kept_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning reports written once, for queries that build several tables from them."""
    return write_table(reports(spark, data_dir), fresh_dir(spark, "fund_reports"))


def _by_year(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return write_table(df, fresh_dir(spark, f"fund_{name}"), ["year"])


def fund_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by_year(spark, fl.series_table(reports(spark, data_dir)), "series")


def fund_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by_year(spark, fl.class_table(reports(spark, data_dir)), "class")


def fund_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by_year(spark, fl.holdings_table(reports(spark, data_dir)), "holdings")


def fund_collateral(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by_year(spark, fl.collateral_table(reports(spark, data_dir)), "collateral")


def filing_version_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.filing_version_mix(fl.parse_filings(_filings(spark, data_dir)))


def filing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.quarantine(fl.parse_filings(_filings(spark, data_dir)))


def new_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    out = funds.new_funds(read_table(spark, data_dir, "fund_listing"), _filings(spark, data_dir))
    funds.notify_if_any(out, "funds in the latest index snapshot have never filed a report")
    return out


def fund_panel_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return funds.panel_by_category(fl.holdings_table(reports(spark, data_dir)))


def issuer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return funds.issuer_exposure(fl.holdings_table(reports(spark, data_dir)))


def missing_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return funds.missing_field_report(fl.holdings_table(reports(spark, data_dir), with_form=True), [lay.form for lay in fl.FORM_LAYOUTS])


def fund_series_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net assets of each fund in every month, carried forward over months without a report."""
    return funds.series_history(fl.series_table(reports(spark, data_dir)))


def holding_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each fund held of an issuer in a report and in the one before."""
    r = kept_reports(spark, data_dir)
    return funds.holding_changes(fl.series_table(r), fl.holdings_table(r))


def collateral_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return funds.collateral_coverage(fl.secured_holdings(reports(spark, data_dir)))


def adviser_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return funds.adviser_assets(fl.series_table(reports(spark, data_dir)), read_table(spark, data_dir, "fund_listing"))


def fund_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return funds.fund_overlap(fl.holdings_table(kept_reports(spark, data_dir)))


def missing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return funds.missing_reports(fl.series_table(reports(spark, data_dir)))


def class_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    r = kept_reports(spark, data_dir)
    return funds.class_month_panel(fl.class_table(r), fl.series_table(r), fl.holdings_table(r))


def fund_yield_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    r = kept_reports(spark, data_dir)
    return funds.yield_regression(fl.class_table(r), fl.holdings_table(r))


# A hypothetical future form version, "N-MFP3", that renames some tags; it shows how a
# caller shreds a new version by supplying its layout next to the known ones.
FUTURE_LAYOUT = fl.FilingLayout(
    form="N-MFP3", series_path="fund", series_id="@seriesId", series_name="fundName",
    period="periodEnd", period_format="yyyy-MM-dd", net_assets="totalNetAssets",
    class_path="shareClass", class_id="@classId", class_net_assets="classNetAssets",
    class_yield="sevenDayNetYield", holding_path="security", issuer_number="issuerId",
    issuer_name="issuerName", category="assetCategory", value="marketValue", holding_yield="securityYield",
    collateral_path="collateral", collateral_issuer="issuerName", collateral_principal="principalAmount",
    collateral_value="collateralValue")


def shred_filings_custom_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings shredded through the known layouts plus a caller-supplied future layout.

    Every filing is parsed once with the merged read schema; filings of the
    new version would be picked up by its layout without code changes.
    """
    layouts = fl.FORM_LAYOUTS + (FUTURE_LAYOUT,)
    parsed = fl.parse_filings(_filings(spark, data_dir), layouts)
    return fl.holdings_table(fl.winning_reports(parsed), with_form=True)
