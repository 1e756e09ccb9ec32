"""Judge URLs by a list of rules, with DataFrame operations only.

A rule names a host and the start of a path. Each URL is looked up under every
parent domain of its host and every length of path that the rules have. A
blocked Bloom filter of the listed keys drops nearly all lookups that cannot
hit; the others meet the rules in an exact hash join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .membership import bloom_blocks, may_contain

#: Words of the Bloom filter; 64 KB hold about 80,000 rules at under 1 % false hits.
BLOCKS = 1 << 13
#: (host, path, verdict)
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path without query and fragment; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", blocks: int = BLOCKS) -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages``.

    ``rules`` has host, path and verdict. A rule fits its host and all
    subdomains if the URL's path starts with the rule's. The longest fitting
    rule decides, of equally long ones that with the longer host; a rule listed
    with several verdicts blocks. A URL that no rule fits, also a null one, has
    a null rule and the verdict ``otherwise``. Rules with nulls are left out.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    listed = rules.where("host is not null and path is not null and verdict is not null").groupBy(F.col("host").alias("_host"), F.col("path").alias("_start")).agg(F.max("verdict").alias("_verdict"))
    lengths = listed.agg(F.sort_array(F.collect_set(F.length("_start")))).scalar()
    looked_up = (
        parts.select("host", "path")
        .withColumn("_host", F.explode(F.expr("transform(sequence(1, size(split(host, '[.]'))), n -> substring_index(host, '.', -n))")))
        .withColumn("_length", F.explode(lengths)).where("length(path) >= _length")
        .select("host", "path", "_host", F.expr("substr(path, 1, _length)").alias("_start"))
        .where(may_contain(bloom_blocks(listed, ["_host", "_start"], blocks), [F.col("_host"), F.col("_start")], blocks))
    )
    best = (
        looked_up.join(listed, ["_host", "_start"])
        .groupBy("host", "path").agg(F.max(F.struct(F.expr("length(_host) + length(_start)"), F.length("_host"), F.concat("_host", "_start").alias("rule"), "_verdict")).alias("_best"))
    )
    return parts.join(best, ["host", "path"], "left").select("page_id", "host", "path", F.col("_best.rule").alias("rule"), F.coalesce("_best._verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the listed rules."""
    return judge_urls(read_table(spark, folder, "pages"), spark.createDataFrame(RULES, "host string, path string, verdict string"))
