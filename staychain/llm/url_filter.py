"""Allowing and blocking addresses by many patterns, of which few run on each.

A pattern can only fit an address that holds all of its literal words. Each pattern
is listed under the rarest of them, and an address runs the patterns listed under
its own words. All steps are DataFrame operations.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staychain.llm.tables import read_table

# Site rules: verdict, host with all subdomains, and start of the path.
SITE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
# Words in an address that mark unwanted pages where no site rule fits.
UNWANTED_WORDS = ["adult", "casino", "pills", "porn", "spam", "viagra", "warez", "xxx"]


def _site_pattern(host: str, path: str) -> tuple[str, list[str]]:
    """The pattern of a site rule, and the words that an address must hold whole to fit it."""
    whole = host + path
    end = "" if re.search(r"[A-Za-z0-9]$", whole) else "/"
    words = re.findall(r"[a-z0-9]+(?=[^a-z0-9])", (whole + end).lower())
    return r"^(?:[^/]*\.)?" + re.sub(r"([^A-Za-z0-9/])", r"\\\1", whole), words


def judge_urls(pages: DataFrame, sites: Sequence[tuple[str, str, str]], unwanted: Sequence[str]) -> DataFrame:
    """``pages`` (with url) and host, path, rule and verdict for each row.

    The host is what stands between the first "://" and the next "/", "?", "#" or the
    end, with A-Z in lower case; the path goes on to "?", "#" or the end. Without "://"
    both are empty. The longest site rule that fits decides and is named in rule (host
    and path). Where none fits, rule is null, and the address is blocked if host or path
    hold an unwanted word, else allowed. Null addresses are allowed. Existing columns of
    the names added are replaced.
    """
    spark = pages.sparkSession
    table = [(host + path, verdict, *_site_pattern(host, path)) for verdict, host, path in sites]
    table += [(None, "block", rf"(?i)(?<![a-z0-9]){re.escape(w)}(?![a-z0-9])", [w.lower()]) for w in unwanted]
    rules = spark.createDataFrame(table, "rule string, rule_verdict string, pattern string, words array<string>")

    after = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)"))
    host = F.coalesce(F.regexp_extract(after, "^[^/?#]*", 0), F.lit(""))
    path = F.coalesce(F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": F.translate(host, upper, upper.lower()), "path": path})

    addresses = pages.select("host", "path").distinct()
    words = F.array_distinct(F.split(F.lower(F.concat("host", "path")), "[^a-z0-9]+"))
    spread = addresses.select("host", "path", F.explode(words).alias("word"))
    # Every address has the empty word too, for patterns without a literal one.
    listed = rules.withColumn("word", F.explode(F.when(F.size("words") > 0, F.col("words")).otherwise(F.array(F.lit("")))))
    known = listed.select("word").distinct()
    frequency = spread.join(known, "word").groupBy("word").agg(F.count("host").alias("n"))
    index = (listed.join(frequency, "word", "left").groupBy("pattern", "rule", "rule_verdict")
             .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")).alias("rarest"))
             .select("pattern", "rule", "rule_verdict", F.col("rarest.word").alias("word")))
    spread = spread.where("word <> ''").unionByName(addresses.withColumn("word", F.lit("")))
    fits = spread.join(index, "word").where("regexp_like(concat(host, path), pattern)")
    best = fits.groupBy("host", "path").agg(F.max(F.struct(F.coalesce(F.length("rule"), F.lit(-1)), "rule", "rule_verdict")).alias("best"))
    return pages.join(best, ["host", "path"], "left").select(
        *[F.col(f"`{c}`") for c in pages.columns], F.col("best.rule").alias("rule"), F.coalesce("best.rule_verdict", F.lit("allow")).alias("verdict"))


def run_url_filter(spark: SparkSession, source: str) -> DataFrame:
    """The verdict on the address of every row of ``pages``."""
    return judge_urls(read_table(spark, source, "pages").select("page_id", "url"), SITE_RULES, UNWANTED_WORDS).drop("url")
