"""Line-first cleaning of documents, in Spark's own functions throughout.

Rules judge each line: punctuation (a longer line that ends no sentence anywhere, or text
drowned in marks), navigation (link bars, breadcrumbs, menu entries) and boilerplate (notices that
sites repeat). Failing lines are removed. A document that loses too much of its text this way is
rejected, as is one that is too short or repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.text import documents

SPACES = r"[\x20\x09-\x0D]+"
REPEAT_WINDOW = 8

# A line that matches one of these is removed.
LINE_RULES = {
    # Eight words or more without any mark that ends or joins sentences.
    "punctuation": r"^(?!.*[.!?…:;。！？؟।])\s*+(?:\S++\s++){7}\S",
    # Four words in a row that each end in two or more marks. Only the first mark of a run can begin a match.
    "marks": r"(?<![^\s\p{L}\p{N}])(?:[^\s\p{L}\p{N}]{2,}+\s++[\p{L}\p{N}]++){3}[^\s\p{L}\p{N}]{2}",
    # Three separators between link texts, or a line that starts and ends as a breadcrumb.
    "navigation": r"(?:^|\s)(?:[|»›·•>]\s+(?:[^\s|»›·•>]+\s+){1,4}){3}|^\s*(?:home|menu|skip to|back to top)\b.{0,80}$",
    "boilerplate": r"\b(?:all rights reserved|privacy policy|terms of (?:use|service)|use cookies|accept cookies"
                   r"|enable javascript|subscribe to our|sign up for|log ?in to|click here|read more|share this"
                   r"|lorem ipsum|licensed under)\b",
}


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def line_removed(line: Column) -> Column:
    """Whether any line rule removes the line."""
    hit = F.lit(False)
    for pattern in LINE_RULES.values():
        hit = hit | line.rlike("(?i)" + pattern)
    return hit


def _same(k: Column, other: Column) -> Column:
    """Whether two places of the sorted list hold the same window."""
    return F.coalesce(F.get("places", k)["hashes"] == F.get("places", other)["hashes"], F.lit(False))


def clean_documents(docs: DataFrame, most_lost: float = 0.5, window: int = REPEAT_WINDOW) -> DataFrame:
    """Measure and clean ``doc_id, text``; one row per document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed
    (under 20 words, or over 30 % of them in repeats), clean_text (the lines that stay), lost (share of
    the characters of words removed) and kept. A null or blank text has no words and is not
    kept. Texts of any length are judged whole; repeated rows each give a row. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    rows = rows.select("*", words_of(F.col("text")).alias("words"), F.split("text", "\n").alias("lines"))
    rows = rows.select(
        "*",
        F.filter("lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("full"),
        F.filter("lines", lambda x: ~line_removed(x)).alias("good"),
        F.when(F.size("words") > window, F.transform(
            F.sequence(F.lit(0), F.size("words") - window),
            lambda k: F.xxhash64(*[F.get("words", k + i) for i in range(window)]))).alias("hashes"),
    )
    # Only texts with a repeated window go on to find its places.
    twice = F.size(F.array_distinct("hashes")) < F.size("hashes")
    rows = rows.select(
        "*", F.when(twice, F.array_sort(F.arrays_zip("hashes", F.sequence(F.lit(0), F.size("hashes") - 1).alias("at"))))
        .alias("places"))
    starts = F.array_sort(F.transform(
        F.filter(F.sequence(F.lit(0), F.size("places") - 1),
                 lambda k: _same(k, k - 1) | _same(k, k + 1)),
        lambda k: F.get("places", k)["at"]))
    rows = rows.select("*", F.when(F.col("places").isNotNull(), starts).alias("starts"))
    # Each window adds its words up to the next repeated one.
    covered = F.aggregate(
        F.zip_with("starts", F.slice("starts", 2, F.size("starts")),
                   lambda a, b: F.least(F.coalesce(b - a, F.lit(window)), F.lit(window))),
        F.lit(0), lambda total, x: total + x)
    n_words = F.size("words")
    repeats = F.coalesce(covered, F.lit(0))
    rows = rows.select(
        "doc_id", n_words.cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size("full") - F.size(F.array_distinct("full"))).cast("long").alias("n_dup_lines"),
        repeats.cast("long").alias("n_repeat_words"), F.array_join("good", "\n").alias("clean_text"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = rows.select("*", failed.alias("base_failed"), F.when(
        F.col("word_chars") > 0, 1 - F.length(F.regexp_replace("clean_text", SPACES, "")) / F.col("word_chars")).otherwise(F.lit(0.0)).alias("lost"))
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= most_lost))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, rule results and verdict of every document."""
    return clean_documents(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost")
