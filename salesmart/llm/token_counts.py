"""Token counts without token ids.

A tokenizer that drops white space gives a text as many tokens as its white-space separated words have together. So

1. words are counted over all texts,
2. each distinct word is tokenized once,
3. every text's word frequencies meet the numbers of tokens: for the most frequent words in a table of bounded
   size that each task holds, for all others in a join.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.bpe import tokenizer_file
from salesmart.llm.text import documents, map_arrow, text_slices
from salesmart.sources.tables import new_run_dir

FREQUENT_WORDS = 200_000   # held by each task; less frequent ones are joined
FREQUENT_BYTES = 64        # longer words are joined, so that the held table is bounded
WHITE_SPACE = r"[\x20\x09-\x0D]+"
_PROBE = "one two's\n\tthree3,  four <|x|>\r\n"


def _load(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _lengths(tokenizer, words: list[str]) -> list[int]:
    return [len(e.ids) for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]


def word_tokens(texts: DataFrame, path: str) -> DataFrame:
    """(word, n, tokens) for every distinct word of ``text``: how often it occurs and its number of tokens."""
    words = texts.select(F.explode(F.split("text", WHITE_SPACE)).alias("word")).where("word <> ''")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _load(path)
        for batch in text_slices(batches, 4096):
            tokens = pa.array(_lengths(tokenizer, batch.column(0).to_pylist()), pa.int64())
            yield pa.record_batch([*batch.columns, tokens], names=["word", "n", "tokens"])

    return map_arrow(words.groupBy("word").agg(F.count("*").alias("n")), tokenize, "word string, n long, tokens long")


def _most_frequent(words: DataFrame) -> DataFrame:
    """The words that occur most, ``FREQUENT_WORDS`` of them at most; words of about the same count come together or not at all."""
    short = words.where(F.octet_length("word") <= FREQUENT_BYTES)
    step, least, total = F.floor(16 * F.log2("n")), None, 0
    for row in short.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        total += row["count"]
        if total > FREQUENT_WORDS:
            break
        least = row.step
    return short.where(step >= least) if least is not None else short.limit(0)


def count_tokens(docs: DataFrame, path: str) -> DataFrame:
    """Bytes (UTF-8) and tokens of every ``text`` by the ``tokenizers`` file at ``path``.

    Returns all columns of ``docs`` but ``text``, of which there must be one at least, with n_bytes and n_tokens.
    Tokens are those of the whole text without added special tokens, truncation or padding; strings of special tokens
    within a text count as the library takes them by default. Null and empty texts have 0 of both. Each row is counted
    by itself, so repeated rows and rows without an id keep their counts. Existing columns of the two names are
    replaced. Raises ValueError for a tokenizer whose tokens depend on white space.
    """
    spark = docs.sparkSession
    tokenizer = _load(path)
    if _lengths(tokenizer, [_PROBE]) != [sum(_lengths(tokenizer, _PROBE.split()))]:
        raise ValueError(f"{path}: tokens of a text are not those of its words")

    folder = new_run_dir(spark, "token-counts")
    word_tokens(docs.select(F.col("text").cast("string")), path).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    frequent = spark.sparkContext.broadcast({
        r.word.encode(): r.tokens for r in _most_frequent(words).select("word", "tokens").collect()})

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("text", "n_bytes", "n_tokens")]
    rest = T.ArrayType(T.StructType().add("word", "string").add("n", "long"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        for batch in text_slices(batches):
            sizes, sums, others = [], [], []
            for text in batch.column(batch.num_columns - 1).cast(pa.binary()).to_pylist():
                counts = Counter(text.split() if text else ())
                sizes.append(len(text or b""))
                sums.append(sum(n * known.get(word, 0) for word, n in counts.items()))
                others.append([{"word": word.decode(), "n": n} for word, n in counts.items() if word not in known])
            yield pa.record_batch([
                *batch.columns[:-1], pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()),
                pa.array(others, pa.list_(pa.struct([("word", pa.string()), ("n", pa.int64())])))],
                names=[*batch.schema.names[:-1], "n_bytes", "n_tokens", "rest"])

    rows = docs.select(F.struct(*kept).alias("row"), F.col("text").cast("string"))
    schema = T.StructType([rows.schema["row"]]).add("n_bytes", "long").add("n_tokens", "long").add("rest", rest)
    # Written, so that each row keeps its number whatever is computed again.
    map_arrow(rows, add_up, schema).withColumn("number", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    counted = spark.read.parquet(f"{folder}/rows")
    missing = counted.select("number", F.explode("rest").alias("one")).select("number", "one.word", "one.n")
    joined = missing.join(words.select("word", "tokens"), "word").groupBy("number").agg(
        F.sum(F.col("n") * F.col("tokens")).alias("more"))
    return counted.join(joined, "number", "left").select(
        "row.*", "n_bytes", (F.col("n_tokens") + F.coalesce("more", F.lit(0))).alias("n_tokens"))


def document_tokens(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether its tokens exceed ``limit``."""
    counted = count_tokens(documents(spark, folder).select("doc_id", "text"), tokenizer_file("word_bpe_49k.json"))
    return counted.select("*", (F.col("n_tokens") > limit).alias("over_limit"))
