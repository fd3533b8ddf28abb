"""Credentials in documents, found through an inverted index of character trigrams.

Each rule is a regular expression.  From it follows which trigrams a text must hold to match at all.  The
index lists, for each of those trigrams, the documents that hold it; documents on all lists of one
alternative are candidates, and only they are searched with the expression.  A rule without a mandatory
trigram is searched for in every document.
"""

from __future__ import annotations

from re import _constants as regex_codes
from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Up to the END line all text belongs to the key.  If that line is missing, the key goes on over lines of base64 and
# header fields, and over long runs of base64 where line ends became spaces.  Line ends may be escaped, as in JSON.
# Possessive repeats keep long keys from filling the stack.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+){0,200}+-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    r"|(?:(?:[\x20\t]*(?:\r?\n|\\r|\\n))++[\x20\t>]*(?:[A-Z][A-Za-z-]+:\x20[^\r\n\\]*+|[A-Za-z0-9+/=]++(?=[\x20\t]*(?:\r?\n|\\[rn]|[\"']|\Z)))"
    r"|\x20+(?:[A-Za-z0-9+/]{24,}+=*+|[A-Za-z0-9+/]++=++))*+)")

BASE_KINDS = ["assign", "access", "hex"]
RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("repository_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abp]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("url_login", r"://[A-Za-z0-9._-]{1,64}:[^/@\s]{6,128}@"),
]
MASK = "<SECRET>"
MAX_CLASS = 4
"""Character classes of up to this many single characters are written out; larger ones end a literal run."""


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams: a text that matches holds all trigrams of one of them.

    An empty list means that the pattern has no mandatory trigram.
    """
    def read(nodes, runs: set[tuple[frozenset[str], str]]) -> set[tuple[frozenset[str], str]]:
        for code, value in nodes:
            if code is regex_codes.LITERAL:
                runs = {extend(run, chr(value)) for run in runs}
            elif code is regex_codes.SUBPATTERN:
                runs = read(value[3], runs)
            elif code is regex_codes.BRANCH:
                runs = set().union(*(read(branch, runs) for branch in value[1]))
            elif code is regex_codes.IN and len(value) <= MAX_CLASS and all(c is regex_codes.LITERAL for c, _ in value):
                runs = {extend(run, chr(char)) for run in runs for _, char in value}
            elif code is regex_codes.MAX_REPEAT:
                least, most, inner = value
                once = read(inner, runs)
                runs = once | runs if (least, most) == (0, 1) else {(grams, "") for grams, _ in (once if least else runs)}
            else:
                runs = {(grams, "") for grams, _ in runs}
        return runs

    def extend(run: tuple[frozenset[str], str], char: str) -> tuple[frozenset[str], str]:
        grams, tail = run
        tail += char.lower()
        return (grams | {tail} if len(tail) == 3 else grams), tail[-2:]

    found = {grams for grams, _ in read(regex_parser.parse(pattern), {(frozenset(), "")})}
    least = [grams for grams in found if not any(other < grams for other in found)]
    return [] if frozenset() in least else sorted(least, key=sorted)


def candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """doc_id and the kinds of secret whose trigram query the document satisfies."""
    wanted = [(rule.kind, f"{rule.kind}{i}", gram, len(grams)) for rule in rules
              for i, grams in enumerate(trigram_query(rule.pattern)) for gram in sorted(grams)]
    # A few rows for each rule, so this side is always small enough to send to every task.
    queries = docs.sparkSession.createDataFrame(wanted, "kind string, alternative string, gram string, needed int")
    grams = F.array(*[F.lit(gram) for gram in sorted({row[2] for row in wanted})])
    postings = (docs.select("doc_id", F.lower("text").alias("lowered"))
                .select("doc_id", F.explode(F.filter(grams, lambda gram: F.contains("lowered", gram))).alias("gram")))
    return (postings.join(F.broadcast(queries), "gram")
            .groupBy("doc_id", "kind", "alternative").agg(F.count(F.lit(1)).alias("held"), F.max("needed").alias("needed"))
            .where("held >= needed")
            .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Where the rule matches: leftmost matches without overlap, less those with too short a value."""
    pattern = F.lit(rule.pattern)
    lengths = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("hit"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"))
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(part["hit"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(part["value"] >= rule.min_length, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(lengths, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` with a column ``secrets``: start, rank, kind and end of each, in order of start and rule.

    Positions count code points; ``end`` is exclusive.  One row comes out for each row that goes in, and all
    columns stay, but for one already named ``secrets``, which is replaced.  A null text has no secrets.
    Rows that share a doc_id, or have none, are searched one by one like all others.
    """
    kinds = candidates(docs, rules).select(F.col("doc_id").alias("_candidate"), F.col("kinds").alias("_kinds"))
    joined = docs.drop("secrets").join(kinds, F.col("doc_id").eqNullSafe(F.col("_candidate")), "left")
    text, parts = F.coalesce("text", F.lit("")), []
    for rank, rule in enumerate(rules):
        spans = _spans(text, rule, rank)
        if trigram_query(rule.pattern):
            spans = F.when(F.array_contains("_kinds", rule.kind), spans)
        parts.append(F.coalesce(spans, F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")))
    return joined.withColumn("secrets", F.array_sort(F.concat(*parts))).drop("_candidate", "_kinds")


def mask_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a fixed mark and ``n_chars`` counted anew.

    Overlapping secrets become one mark.  Texts without secrets, null ones too, stay as they are.
    """
    def cut(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        new = F.when(span["start"] >= state["at"], F.array(gap, F.lit(MASK))).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["kept"], new).alias("kept"))

    masked = F.aggregate(
        "secrets", F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept")), cut,
        lambda state: F.concat(F.array_join(state["kept"], ""), F.substring(F.col("text"), state["at"] + 1, F.length("text"))))
    return (find_secrets(docs, rules)
            .withColumn("text", F.when(F.size("secrets") > 0, masked).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
            .select(docs.columns))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its number of secrets of the base kinds, their digest, and all spans found."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[number(kind) for kind in BASE_KINDS],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
