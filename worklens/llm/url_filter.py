"""Allow and block lists for page URLs, screened by a blocked Bloom filter.

A listed entry is a host and the start of a path.  It fits its host, every subdomain, and every path that
starts with its own.  Each URL is turned into the entries that could fit it.  A Bloom filter split into
512-bit blocks passes possible entries, and an exact hash join on host and path removes the false ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
WORDS_PER_BLOCK = 8
MAX_BLOCKS = 1 << 16
"""The filter never grows beyond 4 MB, so it can be sent to every task; more entries only mean that the
exact join has more false hits to remove."""


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path; both empty for null and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, pattern, 2)


def _bits(key: Column) -> list[Column]:
    """One bit for each word of the key's block."""
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(key, F.lit(i)), F.lit(64)).cast("int"))
            for i in range(WORDS_PER_BLOCK)]


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit("block")), F.lit(blocks)).cast("int")


def bloom_blocks(keys: DataFrame, blocks: int) -> DataFrame:
    """The filter over column ``key``: one row for each block in use, at most ``blocks`` rows."""
    return keys.groupBy(_block(F.col("key"), blocks).alias("block")).agg(
        *[F.bit_or(bit).alias(f"w{i}") for i, bit in enumerate(_bits(F.col("key")))])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every page by the longest fitting entry of ``rules`` (host, path, verdict).

    Returns page_id, host, path, rule (the entry's host and path, or null) and verdict; pages that no entry
    fits get ``default``.  One row comes out for each row that goes in.  Null URLs have an empty host and
    path and fit nothing.  Entries listed twice count once; if their verdicts differ, ``block`` wins.
    Entries without a host or path (null) are ignored.  Other columns of ``pages`` are not read.
    """
    rules = (rules.where("host IS NOT NULL AND path IS NOT NULL").groupBy("host", "path")
             .agg(F.max("verdict").alias("verdict"))
             .select(F.concat_ws(" ", "host", "path").alias("key"), F.concat("host", "path").alias("rule"),
                     F.col("verdict").alias("listed_verdict"), F.length("path").alias("path_length")))
    sizes = rules.agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_set("path_length")).alias("lengths")).first()
    blocks = min(MAX_BLOCKS, max(1, sizes["n"] // 32))
    lengths = F.lit(sizes["lengths"]).cast("array<int>")

    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    distinct = parsed.where("host <> ''").select("host", "path").distinct()
    labels = F.split("host", r"\.")
    tails = F.transform(F.sequence(F.lit(1), F.size("labels")),
                        lambda i: F.array_join(F.slice("labels", i, F.size("labels")), "."))
    starts = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring("path", F.lit(1), n))
    keys = F.flatten(F.transform(tails, lambda tail: F.transform(starts, lambda start: F.concat_ws(" ", tail, start))))
    possible = (distinct.withColumn("labels", labels).select("host", "path", F.explode(keys).alias("key"))
                .withColumn("block", _block(F.col("key"), blocks)))
    passed = F.lit(True)
    for i, bit in enumerate(_bits(F.col("key"))):
        passed = passed & (F.col(f"w{i}").bitwiseAND(bit) != 0)
    hits = (possible.join(F.broadcast(bloom_blocks(rules, blocks)), "block").where(passed)
            .join(rules, "key")
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule"), "rule", "listed_verdict")).alias("best")))
    return (parsed.join(hits, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.listed_verdict", F.lit(default)).alias("verdict")))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page of the crawl with the verdict of the standing allow and block list."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), rules)


JUDGED_PAGES_SQL = r"""
WITH parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)([^?#]*)', 1, 's'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)([^?#]*)', 2, 's') AS path
    FROM pages),
rules(rule_host, rule_path, verdict) AS (VALUES
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
fitting AS (
    SELECT page_id, max_by(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
           max_by(verdict, length(rule_host || rule_path)) AS verdict
    FROM parsed JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
    GROUP BY page_id)
SELECT p.page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parsed p LEFT JOIN fitting f USING (page_id)
"""
