"""Fund filings: shred versioned XML reports into series, class, holdings and collateral tables.

A :class:`FilingLayout` says where each field of the four tables lives in one
form version's XML.  All layouts in use are merged into one read schema, so
each filing body is parsed exactly once by Spark's built-in ``from_xml``; the
per-version fields are then picked by the filing's form and harmonised into one
typed model.  Bodies that are not well-formed XML land in Spark's corrupt-record
column and are set aside with a reason.

The winning report for a (series, period) key is the usable filing received
last (ties to the larger filing id); amendments therefore replace the reports
they restate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType


CORRUPT = "_corrupt_record"
AMOUNT = "decimal(20,2)"


@dataclass(frozen=True)
class FilingLayout:
    """Where one form version keeps each field.

    Paths are '/'-separated element names; ``@name`` is an attribute.  Series
    fields are relative to ``series_path`` (empty: the root element), the class
    list ``class_path`` is relative to the series element, holding fields to a
    holding element, and so on.  ``None`` marks a field the version lacks.
    """

    form: str
    series_path: str
    series_id: str
    series_name: str
    period: str
    period_format: str
    net_assets: str
    class_path: str
    class_id: str
    class_net_assets: str
    class_yield: str | None
    holding_path: str
    issuer_number: str
    issuer_name: str
    category: str | None
    value: str
    holding_yield: str | None
    collateral_path: str | None = None
    collateral_issuer: str | None = None
    collateral_principal: str | None = None
    collateral_value: str | None = None


# The three form versions of money-market fund reports and where they keep each field.
FORM_LAYOUTS = (
    FilingLayout(form="N-MFP", series_path="", series_id="seriesId", series_name="seriesName",
                 period="periodEnd", period_format="MM/dd/yyyy", net_assets="netAssets",
                 class_path="shareClass", class_id="classId", class_net_assets="netAssets",
                 class_yield=None, holding_path="investment", issuer_number="issuerNo",
                 issuer_name="issuerName", category="investmentCategory", value="amortizedCost",
                 holding_yield=None),
    FilingLayout(form="N-MFP1", series_path="", series_id="seriesId", series_name="seriesName",
                 period="reportDate", period_format="yyyy-MM-dd", net_assets="netAssets",
                 class_path="shareClass", class_id="classId", class_net_assets="netAssets",
                 class_yield="sevenDayYield", holding_path="investment", issuer_number="issuerNo",
                 issuer_name="issuerName", category="investmentCategory", value="amortizedCost",
                 holding_yield="yield", collateral_path="collateralItem", collateral_issuer="issuer",
                 collateral_principal="principal", collateral_value="value"),
    FilingLayout(form="N-MFP2", series_path="series", series_id="@id", series_name="name",
                 period="reportDate", period_format="yyyy-MM-dd", net_assets="netAssets",
                 class_path="class", class_id="@id", class_net_assets="netAssets",
                 class_yield="yield7d", holding_path="holding", issuer_number="issuerNumber",
                 issuer_name="issuer", category="category", value="value", holding_yield="yield",
                 collateral_path="collateralItem", collateral_issuer="issuer",
                 collateral_principal="principal", collateral_value="value"),
)


def base_form(form_type: Column) -> Column:
    """Form version without the amendment suffix '/A'."""
    return F.regexp_replace(form_type, r"/A$", "")


# ---------------------------------------------------------------- read schema

def _steps(path: str) -> list[str]:
    return [p for p in path.split("/") if p]


def _field_name(step: str) -> str:
    return "_" + step[1:] if step.startswith("@") else step


class _Tree:
    """Merged element tree of all layouts: leaves are strings, repeated elements arrays."""

    def __init__(self):
        self.children: dict[str, _Tree | None] = {}
        self.repeated: set[str] = set()

    def leaf(self, path: str | None) -> None:
        if not path:
            return
        steps = _steps(path)
        node = self
        for s in steps[:-1]:
            node = node.node(s)
        name = _field_name(steps[-1])
        if isinstance(node.children.get(name), _Tree):
            raise ValueError(f"layouts disagree on {path}: element and text")
        node.children.setdefault(name, None)

    def node(self, step: str, repeated: bool = False) -> "_Tree":
        name = _field_name(step)
        child = self.children.get(name)
        if name in self.children and child is None:
            raise ValueError(f"layouts disagree on {step}: element and text")
        if child is None:
            child = _Tree()
            self.children[name] = child
        if repeated:
            self.repeated.add(name)
        return child

    def path(self, path: str, repeated_last: bool = False) -> "_Tree":
        node = self
        steps = _steps(path)
        for i, s in enumerate(steps):
            node = node.node(s, repeated=repeated_last and i == len(steps) - 1)
        return node

    def schema(self) -> StructType:
        fields = []
        for name, child in self.children.items():
            if child is None:
                fields.append(StructField(name, StringType()))
            else:
                t = child.schema()
                fields.append(StructField(name, ArrayType(t) if name in self.repeated else t))
        return StructType(fields)


def read_schema(layouts: tuple[FilingLayout, ...] | list[FilingLayout]) -> StructType:
    """One ``from_xml`` schema covering every layout, plus the corrupt-record column."""
    root = _Tree()
    for lay in layouts:
        series = root.path(lay.series_path)
        for f in (lay.series_id, lay.series_name, lay.period, lay.net_assets):
            series.leaf(f)
        cls = series.path(lay.class_path, repeated_last=True)
        for f in (lay.class_id, lay.class_net_assets, lay.class_yield):
            cls.leaf(f)
        hold = cls.path(lay.holding_path, repeated_last=True)
        for f in (lay.issuer_number, lay.issuer_name, lay.category, lay.value, lay.holding_yield):
            hold.leaf(f)
        if lay.collateral_path:
            coll = hold.path(lay.collateral_path, repeated_last=True)
            for f in (lay.collateral_issuer, lay.collateral_principal, lay.collateral_value):
                coll.leaf(f)
    schema = root.schema()
    return StructType(schema.fields + [StructField(CORRUPT, StringType())])


def _get(base: Column, path: str | None) -> Column:
    if not path:
        return F.lit(None).cast("string")
    c = base
    for s in _steps(path):
        c = c.getField(_field_name(s))
    return c


def _pick(form: Column, layouts, getter) -> Column:
    """The value a per-layout getter gives, chosen by the row's form."""
    out = None
    for lay in layouts:
        value = getter(lay)
        out = F.when(form == lay.form, value) if out is None else out.when(form == lay.form, value)
    return out


def amount(c: Column) -> Column:
    """Money text with optional thousands commas to decimal(20,2); unparsable gives NULL."""
    return F.regexp_replace(c, ",", "").try_cast(AMOUNT)


# ---------------------------------------------------------------- shredding

def _ends_with_root(body: Column) -> Column:
    """Whether only white space, comments and processing instructions follow the root element.

    The parser stops at the root's end and would not notice anything else behind it.
    """
    root = F.regexp_extract(body, r"^(?s:\s|<\?.*?\?>|<!--.*?-->|<![A-Z][^>]*>)*+<([^\s/>!?]+)", 1)
    end = F.concat(F.lit("</"), root)
    at = F.position(end, body)
    return (at == 0) | F.substr(body, at + F.length(end)).rlike(r"^\s*>(?s:\s|<\?.*?\?>|<!--.*?-->)*+$")


def parse_filings(filings: DataFrame, layouts=FORM_LAYOUTS) -> DataFrame:
    """Parse each filing body once and harmonise it to one nested model.

    Output: filing_id, form_type, form (base version), received_at, listed_series and
    listed_date (series and period as the filing is listed, not as its body says), well_formed,
    series_id, report_date, series_name, net_assets and ``classes`` (array of
    class structs, each with its holdings and their collateral), all typed.
    """
    layouts = tuple(layouts)
    doc = F.from_xml(F.col("body"), read_schema(layouts), {"mode": "PERMISSIVE",
                                                          "columnNameOfCorruptRecord": CORRUPT})
    # Through inline() the parsed document is made once; as a plain column, later filters would parse it again.
    listed = [F.col("series_id").alias("listed_series"), F.col("report_date").alias("listed_date")]
    parsed = filings.select("filing_id", "form_type", "received_at", base_form(F.col("form_type")).alias("form"), *listed,
                            _ends_with_root(F.col("body")).alias("ends"), F.inline(F.array(F.struct(doc.alias("doc")))))
    form = F.col("form")
    root = F.col("doc")

    def series(lay):
        return _get(root, lay.series_path) if lay.series_path else root

    def holding_struct(lay, h):
        coll = None
        if lay.collateral_path:
            coll = F.transform(_get(h, lay.collateral_path), lambda c: F.struct(
                _get(c, lay.collateral_issuer).alias("issuer"),
                amount(_get(c, lay.collateral_principal)).alias("principal"),
                amount(_get(c, lay.collateral_value)).alias("value")))
        empty = F.array().cast("array<struct<issuer:string,principal:decimal(20,2),value:decimal(20,2)>>")
        return F.struct(
            _get(h, lay.issuer_number).try_cast("int").alias("issuer_number"),
            _get(h, lay.issuer_name).alias("issuer_name"),
            _get(h, lay.category).alias("category"),
            amount(_get(h, lay.value)).alias("value"),
            _get(h, lay.holding_yield).try_cast("double").alias("yield"),
            F.coalesce(coll, empty).alias("collateral") if coll is not None else empty.alias("collateral"))

    def classes(lay):
        return F.transform(_get(series(lay), lay.class_path), lambda c: F.struct(
            _get(c, lay.class_id).alias("class_id"),
            amount(_get(c, lay.class_net_assets)).alias("net_assets"),
            _get(c, lay.class_yield).try_cast("double").alias("seven_day_yield"),
            F.coalesce(F.transform(_get(c, lay.holding_path), lambda h: holding_struct(lay, h)),
                       F.array().cast(_HOLDINGS_TYPE)).alias("holdings")))

    period_text = _pick(form, layouts, lambda lay: _get(series(lay), lay.period))
    period = _pick(form, layouts, lambda lay: F.try_to_timestamp(_get(series(lay), lay.period),
                                                                 F.lit(lay.period_format)))
    return parsed.select(
        "filing_id", "form_type", "form", "received_at", "listed_series", "listed_date",
        (root.getField(CORRUPT).isNull() & F.col("ends")).alias("well_formed"),
        _pick(form, layouts, lambda lay: _get(series(lay), lay.series_id)).alias("series_id"),
        F.to_date(period).alias("report_date"),
        period_text.alias("period_text"),
        _pick(form, layouts, lambda lay: _get(series(lay), lay.series_name)).alias("series_name"),
        _pick(form, layouts, lambda lay: amount(_get(series(lay), lay.net_assets))).alias("net_assets"),
        _pick(form, layouts, classes).alias("classes"),
    )


_HOLDINGS_TYPE = ("array<struct<issuer_number:int,issuer_name:string,category:string,value:decimal(20,2),"
                  "yield:double,collateral:array<struct<issuer:string,principal:decimal(20,2),"
                  "value:decimal(20,2)>>>>")


def usable(parsed: DataFrame) -> Column:
    """Well-formed, a known form, and naming its series and period."""
    return (F.col("well_formed") & F.col("series_id").isNotNull() & F.col("report_date").isNotNull())


def quarantine(parsed: DataFrame, layouts=FORM_LAYOUTS) -> DataFrame:
    """Filings that cannot be used, with their listed series and form and a reason."""
    known = [lay.form for lay in layouts]
    reason = (F.when(~F.col("well_formed"), F.lit("malformed XML"))
              .when(~F.col("form").isin(known), F.lit("unknown form version"))
              .when(F.col("series_id").isNull(), F.lit("missing series id"))
              .when(F.col("report_date").isNull(), F.lit("missing or invalid period")))
    return parsed.where(~usable(parsed)).select("filing_id", F.col("listed_series").alias("series_id"), "form_type",
                                                reason.alias("reason"))


def usable_reports(parsed: DataFrame) -> DataFrame:
    """Parsed filings that can be used."""
    return parsed.where(usable(parsed))


def winning_reports(parsed: DataFrame) -> DataFrame:
    """The usable filing received last for each (series_id, report_date), ties to the larger id."""
    ok = usable_reports(parsed)
    w = Window.partitionBy("series_id", "report_date").orderBy(F.desc("received_at"), F.desc("filing_id"))
    return ok.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def series_table(reports: DataFrame) -> DataFrame:
    return reports.select("series_id", "report_date", "series_name", "net_assets", "form", "filing_id",
                          F.year("report_date").cast("int").alias("year"))


def class_table(reports: DataFrame) -> DataFrame:
    c = reports.select("series_id", "report_date", F.explode("classes").alias("c"))
    return c.select(F.col("c.class_id").alias("class_id"), "report_date", "series_id",
                    F.col("c.net_assets").alias("net_assets"), F.col("c.seven_day_yield").alias("seven_day_yield"),
                    F.year("report_date").cast("int").alias("year"))


def _holdings(reports: DataFrame) -> DataFrame:
    c = reports.select("series_id", "report_date", "form", F.explode("classes").alias("c"))
    return c.select("series_id", "report_date", "form", F.col("c.class_id").alias("class_id"),
                    F.explode("c.holdings").alias("h"))


def holdings_table(reports: DataFrame, with_form: bool = False) -> DataFrame:
    """One row per holding; ``with_form`` adds the report's base form version."""
    h = _holdings(reports)
    extra = ["form"] if with_form else []
    return h.select("class_id", "report_date", F.col("h.issuer_number").alias("issuer_number"), "series_id",
                    F.col("h.issuer_name").alias("issuer_name"), F.col("h.category").alias("category"),
                    F.col("h.value").alias("value"), F.col("h.yield").alias("yield"),
                    F.year("report_date").cast("int").alias("year"), *extra)


def collateral_table(reports: DataFrame) -> DataFrame:
    """One row per holding listing collateral: item count and principal and value sums."""
    h = _holdings(reports).where(F.size("h.collateral") > 0)
    zero = F.lit(0).cast(AMOUNT)

    def total(field):
        return F.aggregate("h.collateral", zero, lambda acc, x: (acc + F.coalesce(x[field], zero)).cast(AMOUNT))

    return h.select("class_id", "report_date", F.col("h.issuer_number").alias("issuer_number"),
                    F.size("h.collateral").cast("int").alias("items"),
                    total("principal").cast(AMOUNT).alias("principal"), total("value").cast(AMOUNT).alias("value"),
                    F.year("report_date").cast("int").alias("year"))


def secured_holdings(reports: DataFrame) -> DataFrame:
    """``series_id, report_date, value, collateral_value`` of each holding that lists collateral."""
    total = F.aggregate("h.collateral", F.lit(0).cast(AMOUNT), lambda acc, x: (acc + F.coalesce(x["value"], F.lit(0))).cast(AMOUNT))
    return (_holdings(reports).where(F.size("h.collateral") > 0)
            .select("series_id", "report_date", F.col("h.value").alias("value"), total.alias("collateral_value")))


def filing_version_mix(parsed: DataFrame) -> DataFrame:
    """Filings and malformed filings per year of the listed period and form type."""
    return (parsed.groupBy(F.year("listed_date").cast("int").alias("year"), "form_type")
            .agg(F.count(F.lit(1)).alias("filings"), F.count_if(~F.col("well_formed")).alias("malformed")))
