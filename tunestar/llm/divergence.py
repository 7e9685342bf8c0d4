"""How far the sources of each language differ in the terms that they use.

A text's terms are its runs of letters: one ``bytes.translate`` lowers A-Z and blanks all other
ASCII characters, ``bytes.split`` cuts the rest, and a ``Counter`` for each document gives how often
it holds each term.  Only terms that occur are counted and joined; what the many others add to a
comparison of two sources follows from the sources' totals alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.store import stored
from tunestar.llm.words import slices

HELD_TERMS = 400_000     # counters of a task are sent on when they hold this many
_LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """Runs of letters and non-ASCII characters of a UTF-8 text, A-Z in lower case."""
    return text.translate(_LETTERS).split()


def _count(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """``lang, source, term, n, docs``: occurrences of a term and documents with it; a row without term for each source."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in groups.items():
            size = len(n) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(lang), size), pa.repeat(pa.scalar(source), size),
                 pa.array([None, *n], pa.binary()).cast(pa.string()), pa.array([0, *n.values()], pa.int64()),
                 pa.array([0, *map(docs.__getitem__, n)], pa.int64())], names=["lang", "source", "term", "n", "docs"])
        groups.clear()

    held = 0
    for batch in (s for b in batches for s in slices(b)):
        columns = (batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist())
        for lang, source, text in zip(*columns):
            n, docs = groups.setdefault((lang, source), (Counter(), Counter()))
            held -= len(n)
            found = Counter(terms(text))
            n.update(found)
            docs.update(found.keys())
            held += len(n)
            if held >= most:
                yield from counted()
                held = 0
    yield from counted()


def per_billion(count: Column, total: Column, kinds: Column) -> Column:
    """Share of a term in 1,000,000,000 parts, rounded down, plus one; each kind of term counts once more than it occurs."""
    share = F.call_function("div", (count + 1).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)"),
                            (total + kinds).cast("decimal(20,0)"))
    return share + 1


def gap(p: Column, q: Column) -> Column:
    """Squared difference of two shares, in relation to the second."""
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200, held_terms: int = HELD_TERMS) -> DataFrame:
    """Compare each source of a language with its other sources, and its terms with the whole language.

    Reads ``lang, source, text``, null as empty text, and ignores other columns.  A language keeps the
    terms that at least ``min_docs`` of its documents hold.  Returns ``lang, source, part, item, value, rank``:

    * part ``pair``: one row for each other source (``item``) with the sum of ``gap`` over all kept
      terms, 0 if there are none;
    * part ``term``: the ``top_terms`` terms that the source uses more than its language does.

    Ranks go from the largest value down; equal values are ordered by the item's bytes.  A source whose
    texts have no terms takes part like all others.  An empty table has no rows.
    """
    text = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Rows of a term meet once; its counts by source and in the language both follow from there.
    counted = (text.mapInArrow(lambda b: _count(b, held_terms), "lang string, source string, term string, n long, docs long")
               .repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    term = Window.partitionBy("lang", "term")
    counted = stored(counted.withColumns({"all_n": F.sum("n").over(term), "all_docs": F.sum("docs").over(term)})
                     .where((F.col("all_docs") >= min_docs) | F.col("term").isNull()).drop("docs", "all_docs"), "divergence_terms")
    kept = counted.where("term IS NOT NULL")
    langs = (kept.select("lang", "term", "all_n").distinct().groupBy("lang").agg(F.count("*").alias("kinds"), F.sum("all_n").alias("lang_total")))
    # One row for each source, with its total and the share of a term that it does not hold.
    groups = (counted.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("term").alias("held")).join(langs, "lang", "left")
              .withColumn("none", F.when(F.col("kinds") > 0, per_billion(F.lit(0), F.col("total"), F.col("kinds")))))
    groups = stored(groups, "divergence_sources")
    shares = kept.join(groups.select("lang", "source", "total", "kinds", "none", "lang_total"), ["lang", "source"]).select(
        "lang", "source", "term", "n", "none", per_billion(F.col("n"), F.col("total"), F.col("kinds")).alias("p"),
        per_billion(F.col("all_n"), F.col("lang_total"), F.col("kinds")).alias("q"))
    best = (shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), gap(F.col("p"), F.col("q")).alias("value")))
    return _ranked(best).where(F.col("rank") <= top_terms).unionByName(_ranked(_pairs(groups, shares)))


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Sum of ``gap`` over all kept terms for each two sources of a language.

    Terms that only one of two sources holds are summed by their share, of which there are few; those
    that both hold are joined and corrected; the rest have one and the same gap.
    """
    p, q, no_p, no_q = map(F.col, ("p", "q", "no_p", "no_q"))

    def side(df: DataFrame, source: str, **names: str) -> DataFrame:
        return df.select("lang", F.col("source").alias(source), *[F.col(c).alias(n) for c, n in names.items()])

    both = (side(shares, "source", term="term", p="p", none="no_p").join(side(shares, "item", term="term", p="q", none="no_q"), ["lang", "term"])
            .where("source <> item")
            .select("lang", "source", "item", (gap(p, q) - gap(p, no_q) - gap(no_p, q) + gap(no_p, no_q)).alias("value")))
    levels = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("many"))
    here = (side(levels, "source", p="p", many="many").join(side(groups, "item", none="no_q"), "lang").where("source <> item")
            .select("lang", "source", "item", (F.col("many") * gap(p, no_q)).alias("value")))
    there = (side(levels, "item", p="q", many="many").join(side(groups, "source", none="no_p"), "lang").where("source <> item")
             .select("lang", "source", "item", (F.col("many") * gap(no_p, q)).alias("value")))
    rest = (side(groups, "source", none="no_p", held="held_p", kinds="kinds").join(side(groups, "item", none="no_q", held="held_q"), "lang")
            .where("source <> item").select("lang", "source", "item", F.coalesce(
                (F.col("kinds") - F.col("held_p") - F.col("held_q")) * gap(no_p, no_q), F.lit(0)).alias("value")))
    every = both.unionByName(here).unionByName(there).unionByName(rest)
    return every.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
