"""Quality rules for documents: heuristics first, then likeness to trusted text.

The likeness compares two multinomials over hashed n-grams (words and runs of
symbols, alone and in neighbouring pairs): one of a trusted target set, one of the
whole corpus. A document's score is the log-likelihood ratio per n-gram, and a fixed
threshold decides. Everything is a Spark expression, so no text leaves the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
PIECE = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\x20\x09-\x0D]+"


THRESHOLD = -0.2
PRIOR = 5
NEW = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "likeness"]


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with counts for the heuristic rules; a null text counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (any of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words inside three-word windows that the text holds twice or more).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.withColumns({
        "_words": F.filter(F.split(text, f"{SPACE}+"), lambda x: x != ""),
        "_lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
    })
    docs = docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform("_words", lambda x: F.xxhash64(x)),
    })
    docs = docs.withColumn("_windows", F.when(F.size("_hashes") > 2, F.transform(F.sequence(F.lit(0), F.size("_hashes") - 3), lambda i: F.xxhash64(F.get("_hashes", i), F.get("_hashes", i + 1), F.get("_hashes", i + 2)))))
    # Windows in order of their hash put equal ones side by side; most texts repeat none and skip the sort.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    docs = docs.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    docs = docs.withColumn("_starts", F.filter("_sorted", lambda x, i: (x.h == F.get("_sorted", i - 1).h) | (x.h == F.get("_sorted", i + 1).h)))
    docs = docs.withColumn("_starts", F.sort_array(F.transform("_starts", lambda x: x.i)))
    covered = F.transform("_starts", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_starts", i + 1) - p, F.lit(3))))
    docs = docs.withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda total, x: total + x), F.lit(0)).cast("long"))
    return docs.drop("_words", "_lines", "_hashes", "_windows", "_sorted", "_starts")


def with_ngrams(docs: DataFrame, text_col: str, buckets: int) -> DataFrame:
    """``docs`` with ``_ngrams``: the bucket of each piece of the text and of each pair of neighbours."""
    pieces = F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(PIECE), F.lit(0))
    docs = docs.withColumn("_pieces", F.transform(pieces, lambda x: F.hash(x)))
    pair = lambda x, i: F.pmod(F.hash(x, F.get("_pieces", i + 1)), F.lit(buckets))
    return docs.withColumn("_ngrams", F.concat(F.transform("_pieces", lambda x: F.pmod(x, F.lit(buckets))), F.transform("_pieces", pair))).drop("_pieces")


def likeness_weights(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", buckets: int = 10_000, most_trusted: int = 20_000) -> list[float]:
    """Log-ratio of trusted to corpus frequency for each n-gram bucket.

    Both counts get ``PRIOR`` more at the corpus's own rate, so a bucket with little
    evidence stays near zero and a small target set rejects nothing by chance.

    ``trusted`` has the ids of the target documents in its only column; at most
    ``most_trusted`` of them, picked by hash, form the target. The corpus side counts
    every document. The result has ``buckets`` numbers whatever the corpus size.
    """
    target = trusted.toDF("_trusted").dropna().distinct().orderBy(F.xxhash64("_trusted"), "_trusted").limit(most_trusted)
    source = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    flagged = source.join(F.broadcast(target), F.col("_id") == F.col("_trusted"), "left")
    grams = with_ngrams(flagged, "_text", buckets).select(F.explode_outer("_ngrams").alias("bucket"), F.col("_trusted").isNotNull().cast("long").alias("hit"))
    rows = grams.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("hit").alias("hits")).collect()
    rows = [r for r in rows if r.bucket is not None]  # of texts without pieces
    n, hits = sum(r.n for r in rows), sum(r.hits for r in rows)
    weights = [0.0] * buckets
    for r in rows:
        weights[r.bucket] = math.log((r.hits + PRIOR) / (r.n * hits / n + PRIOR))
    return weights


def quality_verdicts(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD, buckets: int = 10_000) -> DataFrame:
    """``docs`` with the counts of ``text_counts``, ``base_failed``, ``likeness`` and ``kept``.

    A document fails the heuristics with fewer than 50 words or with more than half
    of its words in repeated windows; null and empty texts fail thereby. The others
    are kept if their likeness, the log-likelihood ratio per n-gram, reaches
    ``threshold``. Without trusted documents every likeness is zero.
    Columns of ``docs`` named like a new one are replaced; all others stay.
    """
    weights = likeness_weights(docs, trusted, id_col, text_col, buckets)
    table = F.split(F.lit(" ".join(map(repr, weights))), " ").cast("array<double>")  # folded into a constant
    scored = with_ngrams(docs.drop(*NEW), text_col, buckets)
    total = F.aggregate("_ngrams", F.lit(0.0), lambda so_far, x: so_far + F.get(table, x))
    scored = scored.withColumn("likeness", F.when(F.size("_ngrams") > 0, total / F.size("_ngrams")).otherwise(0.0)).drop("_ngrams")
    scored = text_counts(scored, text_col)
    scored = scored.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("likeness") >= threshold))


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the documents that people marked as good."""
    return spark.read.parquet(f"{root}/labels.parquet").filter("quality = 1").select("doc_id")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts, likeness and verdict for each document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return quality_verdicts(docs, trusted_documents(spark, root)).select("doc_id", "n_words", *NEW[1:6], "kept", "likeness")
