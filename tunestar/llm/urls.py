"""Allow or block URLs: by rules where one fits, else by how their characters read.

The URLs that a rule allows or blocks train two character models.  Each is a
variable-order Markov model: the chance of a character after its last ``order``
characters, smoothed with the chance after one character less, and so on down to
none (Witten-Bell).  A URL's score is the difference of the two log-likelihoods for
each character.  The border lies equally many standard deviations from the mean
scores of the allowed and of the blocked URLs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.exact import ascii_lower
from tunestar.llm.store import stored

ALLOW, BLOCK = "allow", "block"
_START = "\x02"
_END = "\x03"
_UNSEEN = 1e-4


def url_host(url: Column) -> Column:
    """Between ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """From the host's end up to ``?``, ``#`` or the end; empty without a host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, written ``host/path``, that covers the host or a parent domain of it and starts the path."""
    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
    return F.coalesce(*(F.when(fits(r), r) for r in sorted(rules, key=lambda r: (-len(r), r))), F.lit(None))


def _grams(urls: DataFrame, order: int) -> DataFrame:
    """Every character of each URL with the ``order`` characters before it."""
    text = F.concat(F.lit(_START * order), ascii_lower(F.coalesce("url", F.lit(""))), F.lit(_END))
    starts = F.sequence(F.lit(1), F.size("letters") - order)
    return (urls.withColumn("letters", F.split(text, "")).drop("url")
            .withColumn("gram", F.explode(F.transform(starts, lambda i: F.array_join(F.slice("letters", i, order + 1), ""))))
            .drop("letters"))


def _gram_scores(grams: DataFrame, counts: DataFrame, order: int) -> DataFrame:
    """Difference of the log-chances that the two models give the last character of each gram.

    The counts have a row for each different gram, however few bytes they take as files.  They are merged, not
    broadcast: eight broadcasts at once would fill the memory of Spark's driver.
    """
    sides = (ALLOW, BLOCK)
    scored = grams.select("gram").distinct().select("gram", *(F.lit(_UNSEEN).alias(s) for s in sides))
    for k in range(order + 1):
        tail = F.right("gram", F.lit(k + 1))
        seen = counts.groupBy(tail.alias("tail")).agg(*(F.sum(s).alias(f"n_{s}") for s in sides))
        after = seen.groupBy(F.left("tail", F.lit(k)).alias("context")).agg(
            *(F.sum(f"n_{s}").alias(f"all_{s}") for s in sides),
            *(F.count_if(F.col(f"n_{s}") > 0).alias(f"kinds_{s}") for s in sides))

        def chance(s: str) -> Column:
            n, total, kinds = (F.coalesce(f"{x}_{s}", F.lit(0)) for x in ("n", "all", "kinds"))
            return F.when(total > 0, (n + kinds * F.col(s)) / (total + kinds)).otherwise(F.col(s))

        scored = (scored.withColumn("tail", tail).withColumn("context", F.left("tail", F.lit(k)))
                  .join(seen.hint("merge"), "tail", "left").join(after.hint("merge"), "context", "left")
                  .select("gram", *(chance(s).alias(s) for s in sides)))
    return scored.select("gram", (F.log(ALLOW) - F.log(BLOCK)).alias("score"))


def filter_urls(pages: DataFrame, rules: dict[str, str], order: int = 3) -> DataFrame:
    """Judge the ``url`` of every page: ``page_id, host, path, rule, verdict, score``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  ``rule`` is null where none fits; there
    the character models decide.  Without examples of both verdicts, such URLs are allowed.  A null
    URL counts as an empty one.  Other columns are ignored.
    """
    if not rules or set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError("rules must map host/path to allow or block")
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    ruled = reduce(lambda c, r: c.when(F.col("rule") == r, rules[r]), rules, F.when(F.lit(False), ""))
    urls = stored(pages.groupBy("url").agg(F.count("*").alias("n"))
                  .select("url", "n", host.alias("host"), path.alias("path"))
                  .withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
                  .withColumn("ruled", ruled).withColumn("url_id", F.monotonically_increasing_id()), "url_rules")
    counts = stored(_grams(urls.where("ruled IS NOT NULL").select("url", "n", "ruled"), order).groupBy("gram").agg(
        *(F.sum(F.when(F.col("ruled") == s, F.col("n")).otherwise(0)).alias(s) for s in (ALLOW, BLOCK))), "url_grams")
    grams = _grams(urls.select("url_id", "url"), order)
    scores = stored(grams.join(_gram_scores(grams, counts, order), "gram").groupBy("url_id")
                    .agg(F.avg("score").alias("score")), "url_scores")
    judged = urls.join(scores.hint("merge"), "url_id")
    of = lambda f, side: f(F.when(F.col("ruled") == side, F.col("score")))
    mean_a, mean_b, sd_a, sd_b = judged.agg(
        of(F.avg, ALLOW), of(F.avg, BLOCK), of(F.stddev_pop, ALLOW), of(F.stddev_pop, BLOCK)).first()
    if mean_a is None or mean_b is None:
        border = float("-inf")
    else:
        border = (mean_a * sd_b + mean_b * sd_a) / (sd_a + sd_b) if sd_a + sd_b else (mean_a + mean_b) / 2
    verdict = F.coalesce("ruled", F.when(F.col("score") >= border, ALLOW).otherwise(BLOCK))
    judged = judged.withColumn("verdict", verdict)
    return (pages.select("page_id", "url").join(judged, pages["url"].eqNullSafe(judged["url"]))
            .select("page_id", "host", "path", "rule", "verdict", "score"))
