"""Allow or block pages by rules on their host and path.

A rule fits its host and all subdomains, for paths that begin with the rule's.
Each URL is expanded into the expressions that a fitting rule could have: the
ends of its host at a dot, with the beginnings of its path, in the lengths that
rules have. A short prefix of each expression's digest finds candidate rules by
an equi-join, whatever their number, and the full digest confirms them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Host, path, verdict.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
NO_RULE = "allow"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX = 8  # hexadecimal digits of a digest that are joined on


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both are empty for a null or a text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    rest = F.regexp_extract(rest, r"(?s)^[^?#]*", 0)
    host = F.regexp_extract(rest, r"(?s)^[^/]*", 0)
    return F.translate(host, UPPER, LOWER), F.substr(rest, F.char_length(host) + 1)


def rules_table(spark: SparkSession, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Rules (host, path, verdict) as a table."""
    return spark.createDataFrame(RULES if rules is None else rules, "host string, path string, verdict string")


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    Of all ``rules`` (host, path, verdict) that fit, the longest wins; of equally
    long ones the one with the longer host, then a block. Pages that no rule fits have a null rule
    and are allowed. Repeated rows are judged each.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    own = rules.where("host is not null and path is not null").select(
        F.concat("host", "path").alias("rule"),
        F.char_length("host").alias("host_letters"),
        "verdict",
        F.size(F.split("host", r"\.", -1)).alias("labels"),
        F.char_length("path").alias("letters"),
        _digest(F.col("host"), F.col("path")).alias("digest"),
    )
    # Lengths that rules have: labels of the host and characters of the path.
    shapes = [list(row) for row in own.select("labels", "letters").distinct().collect()]

    urls = pages.select("host", "path").distinct()
    shape = F.explode(F.lit(shapes).cast("array<array<int>>"))
    urls = urls.withColumn("shape", shape).selectExpr("host", "path", "shape[0] as labels", "shape[1] as letters")
    urls = urls.where((F.col("labels") <= F.size(F.split("host", r"\.", -1))) & (F.col("letters") <= F.char_length("path")))
    digest = _digest(F.expr("substring_index(host, '.', -labels)"), F.expr("substring(path, 1, letters)"))
    urls = urls.select("host", "path", digest.alias("url_digest"))

    own = own.withColumn("key", F.substring("digest", 1, PREFIX))
    found = urls.withColumn("key", F.substring("url_digest", 1, PREFIX)).join(own, "key").where("url_digest = digest")
    order = F.struct(F.char_length("rule"), "host_letters", F.col("verdict") == "block")
    best = found.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), order).alias("best"))
    verdict = F.coalesce("best.verdict", F.lit(NO_RULE)).alias("verdict")
    return pages.join(best, ["host", "path"], "left").select("page_id", "host", "path", "best.rule", verdict)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdicts on the pages of a source folder under RULES."""
    return judge_pages(spark.read.parquet(f"{source_dir}/pages.parquet"), rules_table(spark))
