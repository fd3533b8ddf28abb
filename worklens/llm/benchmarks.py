"""Documents that leak benchmark questions, also with their numbers and names changed.

Texts are brought to templates: numbers, units after a number, and names become typed placeholders, and the
rest is lower-cased and loses the punctuation at word ends.  Windows of template words are joined by hash, and so
are those of the plain words, which find questions of any length and copies in other capitals.  Windows that match
at one shift form a passage.  A passage is a leak if it is long enough and its slots are consistent: wherever the
question repeats a number or name, the document repeats its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.llm.joins import sized
from worklens.session import cut_lineage

WINDOW = 8
LEAST_ITEM = 5
"""Questions of fewer words say too little to be recognised by their template or amid others: only their plain words
match, as a sentence, quotation or line of their own."""
PASSAGE = 13
"""Words that a passage must cover; shorter questions must be there from end to end, but for the first word."""

NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
UNITS = ("km cm mm kg mg g m l ml s h min hours minutes seconds days weeks months years miles feet inches "
         "pounds ounces dollars euros cents percent degrees litres liters metres meters").split()
OPENERS = """A An The What Which Who Whom Whose When Where Why How If In On At Of For From To By With And But Or Then There
    This That These Those It He She They We You I His Her Their Its Is Are Was Were Do Does Did Has Have Had Can Could
    Should Would Each Every All Some No Not After Before Der Die Das Ein Eine Was Wer Wie Wo Wann Warum Welche Welcher
    Welches Wenn Im Es Er Sie Wir Und Aber Le La Les Un Une Des Que Quel Quelle Quels Quelles Qui Comment Combien Pourquoi
    Quand Si Il Elle Ils Elles Dans Et El Los Las Una Qué Cuál Cuántos Cuántas Quién Cómo Dónde Cuándo En""".split()
"""Words that often begin a sentence and are no names, so their capital says nothing."""
OPENING, CLOSING = r"""\"'“”„«‘(\[¿¡""", r""".,;:!?\"'“”»’)\]"""
SPACE = r"[\x20\x09-\x0D]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda word: word != "")


def _bare(text: Column) -> Column:
    """Lower-cased text without the quotes, brackets and punctuation around its words."""
    text = F.regexp_replace(text, rf"[{OPENING}](?<!\S[{OPENING}])[{OPENING}]*(?=[\p{{L}}\p{{N}}<])", "")
    return F.lower(F.regexp_replace(text, rf"[{CLOSING}](?<=[\p{{L}}\p{{N}}>][{CLOSING}])[{CLOSING}]*(?=\s|$)", ""))


def _plain(text: Column) -> Column:
    return F.array_join(_words(_bare(text)), " ")


def template(text: Column) -> Column:
    """Template words, one for each word of the text.

    A capitalised word is a name wherever it stands, so a question has the same template inside a sentence.  Words
    all in capitals are names only amid others, or else a text in capitals would consist of names.
    """
    text = F.regexp_replace(text, r"\d+(?:[.,]\d+)*", NUMBER)
    text = F.regexp_replace(text, rf"{NUMBER}(\x20?)(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", rf"{NUMBER}$1{UNIT}")
    text = F.regexp_replace(text, r"(?=\p{Lu})(?<![\p{L}\p{N}>'-])(?:(?=\p{Lu}['\p{Ll}])|(?<=[\p{Ll},;]\x20))"
                            rf"(?!(?:{'|'.join(OPENERS)})(?![\p{{L}}'-]))\p{{Lu}}[\p{{L}}'-]*", NAME)
    return _words(_bare(text))


def _windows(frame: DataFrame, forms: list[tuple[bool, int]]) -> DataFrame:
    """``frame`` with a row for each window of its plain and template words: plain, width, place and hash.

    ``forms`` says which widths are wanted of the plain words and which of the template.
    """
    keep = [c for c in frame.columns if c != "text"]

    def hashed(words: str, width: int) -> Column:
        # Single words are read in place; a slice would copy the whole array for each window.
        return F.when(F.size(words) >= width, F.transform(
            F.sequence(F.lit(0), F.size(words) - width), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)])))

    found = [F.struct(F.lit(plain).alias("plain"), F.lit(width).alias("width"),
                      hashed("plain_words" if plain else "template_words", width).alias("hashes")) for plain, width in forms]
    return (frame.select(*keep, _words(_bare(F.col("text"))).alias("plain_words"), template(F.col("text")).alias("template_words"))
            .select(*keep, F.explode(F.array(*found)).alias("form"))
            .select(*keep, "form.plain", "form.width", F.posexplode("form.hashes").alias("place", "window")))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark question that it holds.

    Returns doc_id, item_id, n_windows (matching windows of the longest passage) and verbatim (false if
    numbers, names or units differ).  Null texts and ids match nothing; repeated rows count once; other
    columns are not read.  Windows are those of the whole text.  Questions of up to eight words must be there as a
    whole, and those of fewer than five word for word as a sentence, quotation or line of their own.
    """
    items = (benchmark.where("item_id IS NOT NULL").select("item_id", "text").distinct()
             .select("item_id", "text", template(F.col("text")).alias("template")).where(F.size("template") > 0)
             .withColumn("item_words", F.size("template")))
    items = cut_lineage(items)
    own = F.least("item_words", F.lit(WINDOW))
    sizes = items.agg(F.coalesce(F.sum("item_words"), F.lit(0)).alias("rows"), F.collect_set(own).alias("widths")).first()
    widths = sorted(sizes["widths"]) or [WINDOW]
    forms = [(True, width) for width in widths] + [(False, width) for width in widths if width >= LEAST_ITEM]
    wanted = (_windows(items.select("item_id", "item_words", "text"), forms).where(F.col("width") == own)
              .select("item_id", "item_words", "plain", "width", F.col("place").alias("item_place"), "window"))
    there = _windows(docs.where("doc_id IS NOT NULL").select("doc_id", "text"), forms)
    enough = F.least(F.lit(PASSAGE) - F.col("width") + 1, F.greatest(F.col("item_words") - F.col("width"), F.lit(1)))
    passages = cut_lineage(
        there.join(sized(wanted, 2 * sizes["rows"]), ["window", "width", "plain"])
        .groupBy("doc_id", "item_id", "item_words", "plain", "width", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.count_distinct("item_place").alias("n_windows"), F.min("item_place").alias("first"),
             F.max("item_place").alias("last"))
        .where(F.col("n_windows") >= enough))
    return _with_consistent_slots(passages, docs, items)


def _with_consistent_slots(passages: DataFrame, docs: DataFrame, items: DataFrame) -> DataFrame:
    """Passages whose slots are filled the same way throughout, the longest for each document and item."""
    said = (items.select("item_id", _words(F.col("text")).alias("item_said"), "template", _plain(F.col("text")).alias("item_plain"))
            .where(F.size("template") == F.size("item_said")))
    slots = F.filter(F.sequence(F.col("first"), F.col("last") + F.col("width") - 1),
                     lambda i: F.get("template", i).rlike(f"{NUMBER}|{NAME}|{UNIT}"))
    asked = passages.join(said, "item_id").withColumn("slots", slots).drop("template")
    texts = (docs.join(sized(passages.select("doc_id").distinct(), passages.count()), "doc_id", "left_semi")
             .select("doc_id", _words(F.col("text")).alias("doc_said"), F.split("text", r"\n|(?<=[.!?])\s|[\"“”„«»]").alias("sentences")).distinct())
    alone = F.exists("sentences", lambda sentence: _plain(sentence) == F.col("item_plain"))
    pairs = F.array_distinct(F.transform("slots", lambda i: F.struct(
        _bare(F.get("item_said", i)).alias("asked"), _bare(F.get("doc_said", (i + F.col("shift")).cast("int"))).alias("found"))))
    return (asked.join(texts, "doc_id").where((F.col("item_words") >= LEAST_ITEM) | alone).withColumn("pairs", pairs)
            .where(F.size("pairs") == F.size(F.array_distinct("pairs.asked")))
            .groupBy("doc_id", "item_id")
            .agg(F.max("n_windows").alias("n_windows"),
                 F.bool_or(F.forall("pairs", lambda p: p["asked"] == p["found"])).alias("verbatim")))


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark question."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the corpus that holds a benchmark question, with the question."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
