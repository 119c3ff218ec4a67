"""Allow or block URLs by host rules, and by character models where no rule fits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table, written

ORDER = 3  # characters of context
SYMBOLS = 32  # size of the alphabet that URLs are reduced to
#: The verdict of a host and all its subdomains for paths that begin with the rule's path.
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct (rule, verdict) of the longest of ``rules`` (host, path, verdict) that fits."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _codes(host: Column, path: Column) -> Column:
    """URL text as an array of symbols: a-z 1 to 26, then digit, dot, slash, dash, other."""
    text = F.lower(F.concat(F.lit("/" * ORDER), host, path, F.lit("/")))
    text = F.regexp_replace(F.regexp_replace(text, "[0-9]", "0"), "[^a-z0./\\-]", "_")
    symbols = F.split(F.translate(text, "0./-_", "{|}~\x7f"), "")
    return F.transform(symbols, lambda s: F.ascii(s) - 96)


def _contexts(rows: DataFrame, codes: str) -> DataFrame:
    """One row per symbol of each URL with ``gram``: the symbol after ORDER earlier ones, as
    a number below SYMBOLS ** (ORDER + 1)."""
    grams = F.transform(F.sequence(F.lit(ORDER + 1), F.size(codes)), lambda i: sum(
        (F.element_at(codes, (i - k).cast("int")) * SYMBOLS**k for k in range(ORDER + 1)), F.lit(0)))
    return rows.withColumn("gram", F.explode(grams)).drop(codes)


def character_models(labelled: DataFrame) -> DataFrame:
    """Log-likelihood ratio of each symbol in its context between accepted and rejected URLs.

    ``labelled`` has ``codes`` and ``accepted``.  Each model estimates a symbol from its ORDER
    predecessors, smoothed with the estimate from one predecessor less, down to none: a
    context's weight is its count against its number of different followers.  The result is
    one row per gram seen in either set, at most SYMBOLS ** (ORDER + 1) rows.
    """
    counts = written(_contexts(labelled, "codes").groupBy("gram")
                     .agg(F.count_if(F.col("accepted")).alias("n_yes"), F.count_if(~F.col("accepted")).alias("n_no")),
                     "url-grams")
    result = counts.select("gram")
    for side in ("yes", "no"):
        lower, estimate = F.lit(1 / SYMBOLS), None
        grams = counts.select("gram", F.col(f"n_{side}").alias("n"))
        for order in range(ORDER + 1):
            shorter = F.col("gram") % SYMBOLS ** (order + 1)
            level = grams.groupBy(shorter.alias("short")).agg(F.sum("n").alias("n"))
            context = F.floor(F.col("short") / SYMBOLS) if order else F.lit(0)
            totals = level.groupBy(context.alias("context")).agg(F.sum("n").alias("total"), F.count_if(F.col("n") > 0).alias("kinds"))
            level = (level.withColumn("context", context).join(totals, "context")
                     .select("short", "n", "total", "kinds"))
            if estimate is not None:
                level = level.join(estimate.withColumnRenamed("short", "less"),
                                   F.col("short") % SYMBOLS**order == F.col("less"))
                lower = F.col("p")
            smoothed = F.when(F.col("total") > 0, (F.col("n") + F.col("kinds") * lower) / (F.col("total") + F.col("kinds"))
                              ).otherwise(lower)
            estimate = level.select("short", smoothed.alias("p"))
        result = result.join(estimate.select(F.col("short").alias("gram"), F.log("p").alias(side)), "gram")
    return result.select("gram", (F.col("yes") - F.col("no")).alias("ratio"))


def _mean_ratios(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``score``, the mean ratio over each URL's symbols, to (page_id, host, path, found).

    The models have at most SYMBOLS ** (ORDER + 1) rows whatever the input, so they are
    broadcast.  Symbols of one row meet in the task that read it.
    """
    numbered = rows.withColumn("row", F.monotonically_increasing_id()).withColumn("codes", _codes(F.col("host"), F.col("path")))
    return (_contexts(numbered, "codes").join(F.broadcast(models), "gram", "left")
            .groupBy("row", "page_id", "host", "path", "found").agg(F.avg(F.coalesce("ratio", F.lit(0.0))).alias("score"))
            .drop("row"))


def _cut(scored: DataFrame) -> float:
    """The score at which as large a share of allowed URLs falls below as of blocked ones above."""
    steps = [n / 200 for n in range(1, 200)]
    marks = scored.groupBy(F.col("found.verdict").alias("verdict")).agg(
        F.percentile_approx("score", steps, 10_000).alias("marks")).where("verdict is not null").collect()
    marks = {r.verdict: r.marks for r in marks}
    if len(marks) < 2:
        return 0.0
    return next(((a + b) / 2 for a, b in zip(marks["allow"], reversed(marks["block"])) if a >= b), marks["allow"][-1])


def judged_urls(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url) by the rules, or else by its characters.

    Four fifths of the URLs that a rule judges train two character models, one of allowed and
    one of blocked URLs; the rest of them set the cut.  URLs without a rule are allowed if
    their mean log-likelihood ratio per character reaches it.  Unless rules allow some URLs
    and block others, there is nothing to learn from and the cut is 0.  Null urls and ones
    without ``://`` have neither host nor path and are judged as empty texts.  Other columns
    are ignored, and every row has its own result.

    Returns page_id, host, path, rule (null if none fits), verdict and score.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    held_out = F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0
    labelled = (parts.where(F.col("found").isNotNull() & ~held_out)
                .select(_codes(F.col("host"), F.col("path")).alias("codes"), (F.col("found.verdict") == "allow").alias("accepted")))
    models = written(character_models(labelled), "url-models")
    scored = written(_mean_ratios(parts, models), "url-scores")
    learnt = F.when(F.col("score") >= _cut(scored.where(held_out)), "allow").otherwise("block")
    return scored.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", learnt).alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for the URLs of all pages."""
    return judged_urls(read_table(spark, data_dir, "pages"), RULES)
