"""Quality rules for texts: fixed limits, and divergence from the usual text of a language.

Each document has two histograms: its characters by class, and its words by the
language whose most common words they are among, or none.  The reference of a
language adds up the histograms of its documents.  A document at too large a
Jensen-Shannon distance from the reference reads unlike the language and is
rejected.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigledger.llm.store import materialize

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Character classes as regular expression sets; a last class holds all other characters of words.
CHARACTER_CLASSES = (r"\p{Lu}", r"\p{Nd}", SYMBOLS, "!?", r".,;:'\"()-")

#: The most common words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that it for as with was on are be by this at from or".split(),
    "der die und das von zu den mit ist im für nicht ein eine auf sich dem auch als werden".split(),
    "le la les des et un une du en est que qui dans pour par sur au ne pas plus".split(),
    "el los las de y una por con para del se al como su lo más pero sus este es".split(),
)

MIN_WORDS = 50
#: Texts shorter than this say too little about their distributions to be rejected by them.
MIN_WORDS_DISTANCE = 50
MAX_CHARACTER_DISTANCE = 0.27
#: Few words scatter more: 1 / sqrt(words) comes on top.
MAX_WORD_DISTANCE = 0.11


def _characters_of(text: Column, members: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{members}]+", "")).cast("double")


def _words_among(common: list[str]) -> Column:
    return F.size(F.filter("words", lambda word: F.lower(word).isin(common))).cast("double")


def _words_in_repeated_windows(docs: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: the words in windows of three that ``words`` holds more than once.

    Equal windows meet by sorting (hash, position), so a text full of repeats takes no
    longer than another.  Each array is a column of its own: an expression that a
    lambda refers to would else be computed again for every element.
    """
    at = lambda name, i: F.get(F.col(name), i)
    windows = F.transform("words", lambda w, i: F.xxhash64(w, at("words", i + 1), at("words", i + 2)))
    whole = F.greatest(F.size("words") - 2, F.lit(0))
    docs = docs.withColumn("windows", F.slice(windows, 1, whole))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    docs = docs.withColumn("placed", F.when(repeats, F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")))
    again = F.transform("placed", lambda x, j: F.when(
        (x["h"] == at("placed", j + 1)["h"]) | (x["h"] == F.get(F.col("placed"), j - 1)["h"]), x["i"]))
    docs = docs.withColumn("starts", F.sort_array(F.filter(again, lambda i: i.isNotNull())))
    covered = F.aggregate("starts", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda seen, i: F.struct(
        (seen["n"] + F.least(F.lit(3), i - seen["last"])).alias("n"), i.alias("last")))
    return docs.withColumn("n_repeat_words", covered["n"].cast("long")).drop("windows", "placed", "starts")


def describe(docs: DataFrame) -> DataFrame:
    """doc_id, lang, the counts of the fixed rules, and the two histograms of each text."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", "lang", text.alias("text")).withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    docs = _words_in_repeated_windows(docs.withColumn("lines", lines))
    docs = docs.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.regexp_replace("text", SPACE, "")).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "classes": F.array(*(_characters_of(F.col("text"), members) for members in CHARACTER_CLASSES)),
        "common": F.array(*(_words_among(own) for own in COMMON_WORDS)),
    })
    rest = lambda total, parts: F.concat(parts, F.array(total - F.aggregate(parts, F.lit(0.0), lambda a, b: a + b)))
    return docs.select(
        "doc_id", "lang", "n_words", "word_chars", F.get("classes", F.lit(2)).cast("long").alias("n_symbols"), "n_dup_lines",
        "n_repeat_words", rest(F.col("word_chars"), F.col("classes")).alias("characters"),
        rest(F.col("n_words"), F.col("common")).alias("vocabulary"))


def _shares(histogram: Column) -> Column:
    total = F.aggregate(histogram, F.lit(0.0), lambda a, b: a + b)
    return F.transform(histogram, lambda x: x / F.greatest(total, F.lit(1e-9)))


def jensen_shannon(a: Column, b: Column) -> Column:
    """The Jensen-Shannon distance (0 to 1) between two histograms, arrays of equal length."""
    part = lambda x, middle: F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)
    terms = F.zip_with(_shares(a), _shares(b), lambda x, y: (part(x, (x + y) / 2) + part(y, (x + y) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, t: s + t), F.lit(0.0)))


def apply_rules(docs: DataFrame) -> DataFrame:
    """Counts, distances and the verdict for each row of ``docs`` (doc_id, text, lang).

    ``base_failed``: fewer than 50 words, or more than half of them in repeated windows
    of three words.  ``kept``: not failed, and both distributions close enough to those
    of the document's language, as far as the text is long enough to tell.  The
    references cover all documents that pass the fixed rules; a document without a
    language is compared with all of them together.  Null and blank texts have counts
    of 0 and fail.  Each input row gives one output row.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = materialize(describe(docs).withColumn("base_failed", failed), "text-counts")
    total = lambda name, size: F.array(*(F.sum(F.get(_shares(F.col(name)), F.lit(k))) for k in range(size)))
    sums = [total("characters", len(CHARACTER_CLASSES) + 1).alias("usual_characters"),
            total("vocabulary", len(COMMON_WORDS) + 1).alias("usual_vocabulary")]
    good = rows.filter("not base_failed")
    usual = good.filter("lang is not null").groupBy(F.col("lang").alias("name")).agg(*sums).unionByName(
        good.agg(*sums).withColumn("name", F.lit(None).cast("string")))
    distance = lambda own: F.when(
        F.col("n_words") >= MIN_WORDS_DISTANCE, jensen_shannon(F.col(own), F.col(f"usual_{own}")))
    judged = rows.join(usual, F.col("lang").eqNullSafe(F.col("name")), "left").withColumns({
        "character_distance": distance("characters"), "word_distance": distance("vocabulary")})
    usual_text = (F.coalesce("character_distance", F.lit(0.0)) <= MAX_CHARACTER_DISTANCE) & (
        F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE + 1 / F.sqrt(F.greatest("n_words", F.lit(1))))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & usual_text).alias("kept"), "character_distance", "word_distance")
