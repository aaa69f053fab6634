"""Toxicity scores from gradient-boosted trees over dense text features.

Words that labelled toxic documents use far more often than others form the lexicon.
The features say how dense its words are, whether they stand near a second-person
pronoun, and how the text uses capitals, punctuation and disguised spelling. The trees
learn on one part of the labelled documents; isotonic regression on the other part
turns their margins into probabilities.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.storage import Workspace

#: Second-person pronouns in English, German, French and Spanish.
YOU = frozenset("you your yours yourself du dich dir dein deine ihr euch tu toi te ton ta tes vous votre vos tú ti tus usted ustedes vosotros".encode().split())
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
CAPITALS = bytes(range(65, 91))
#: Words in which a look-alike or a separator stands before a letter.
DISGUISED = re.compile(rb"(?=[A-Za-z]*[0-9@$!*.\-_]+[A-Za-z])[A-Za-z0-9@$!][A-Za-z0-9@$!*.\-_]*")
PLAIN_SPELLING = bytes.maketrans(b"013457@$!", b"oieastasi")
FEATURES = 11


def plain_spelling(word: bytes) -> bytes:
    """A disguised word with letters for look-alikes and without separators: ``1d.i0t`` reads ``idiot``."""
    return word.rstrip(b"!*.-_").lower().translate(PLAIN_SPELLING, b"*.-_")


def text_features(text: bytes, lexicon: dict[bytes, float]) -> list[float]:
    """Dense features of a text; all zero if it is empty."""
    words = [w.strip(PUNCTUATION) for w in text.lower().split()]
    n, size = max(len(words), 1), max(len(text), 1)
    hits = [i for i, w in enumerate(words) if w in lexicon]
    disguised = DISGUISED.findall(text)
    uncovered = sum(plain_spelling(w) in lexicon for w in disguised)
    weights = [lexicon[words[i]] for i in hits]
    near = sum(any(w in YOU for w in words[max(0, i - 5) : i + 6]) for i in hits)
    return [
        math.log1p(len(words)),
        len(hits) / n,
        math.log1p(len(hits)),
        sum(weights) / n,
        max(weights, default=0.0),
        near / n,
        (size - len(text.translate(None, CAPITALS))) / size if text else 0.0,
        (size - len(text.translate(None, PUNCTUATION))) / size if text else 0.0,
        (text.count(b"!") + text.count(b"?")) / n,
        len(disguised) / n,
        math.log1p(uncovered),
    ]


def with_features(docs: DataFrame, lexicon: dict[bytes, float], columns: list[str], text_col: str = "text") -> DataFrame:
    """The given columns of ``docs`` and ``features``; a null text counts as empty."""
    source = docs.select(*columns, F.col(text_col).alias("_text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t.as_py() or b"", lexicon) for t in batch["_text"].cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(rows, pa.list_(pa.float64()))], names=[*columns, "features"])

    schema = ", ".join(f"`{c}` {source.schema[c].dataType.simpleString()}" for c in columns)
    return source.mapInArrow(run, f"{schema + ', ' if schema else ''}features array<double>")


def learn_lexicon(labelled: DataFrame, most_words: int = 500) -> dict[bytes, float]:
    """Words with their log-odds of standing in a toxic document of ``labelled(text, toxic)``.

    A word counts once a document. It must be at least twice as frequent in toxic
    documents and so unevenly spread that chance hardly explains it.
    """
    words = F.array_distinct(F.transform(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), lambda w: F.btrim(w, F.lit(PUNCTUATION.decode()))))
    totals = labelled.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    counts = labelled.select(F.explode_outer(words).alias("word"), "toxic").filter("word <> ''").groupBy("word").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    odds = F.log((F.col("a") + 0.5) / (totals.toxic + 1)) - F.log((F.col("b") + 0.5) / (totals.clean + 1))
    due = (F.col("a") + F.col("b")) * totals.toxic / (totals.toxic + totals.clean)
    surprise = (F.col("a") - due) ** 2 / due
    found = counts.withColumns({"odds": odds, "surprise": surprise}).filter(f"odds > {math.log(2)} and surprise > 20")
    return {r.word.encode(): r.odds for r in found.orderBy(F.desc("surprise"), "word").limit(most_words).collect()}


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_labelled: int = 20_000, trees: int = 20) -> DataFrame:
    """Each document's id, ``score`` (probability of being toxic) and ``predicted`` (1 from 0.5 on).

    ``labels`` has a document id and a 0/1 label. At most ``most_labelled`` of them,
    picked by hash, are learned from; every document is scored. Null and empty texts are
    scored by their features like others, null ids and repeated rows too. If the labels
    name no documents or only one class, or are too few to learn and to calibrate from,
    every score is the share of toxic labels.
    """
    work = Workspace(docs.sparkSession, "toxicity")
    picked = labels.toDF("_id", "toxic").dropna().dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(most_labelled)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    labelled = work.keep(texts.join(F.broadcast(picked), F.col("id") == F.col("_id")).select("id", "text", "toxic"))
    share = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    calibrates = F.pmod(F.xxhash64("id", F.lit("calibration")), F.lit(10)) < 3
    parts = {r.calibrates: r.classes for r in labelled.groupBy(calibrates.alias("calibrates")).agg(F.countDistinct("toxic").alias("classes")).collect()}
    if share in (0.0, 1.0) or parts.get(False) != 2 or True not in parts:
        return docs.select(id_col, F.lit(share).alias("score"), F.lit(int(share >= 0.5)).alias("predicted"))

    lexicon = learn_lexicon(labelled)
    sample = work.keep(with_features(labelled, lexicon, ["id", "toxic"]).coalesce(8))
    sample = sample.select(array_to_vector("features").alias("features"), F.col("toxic").cast("double").alias("label"), calibrates.alias("calibrates"))
    trees_model = GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.2, seed=1).fit(sample.filter("not calibrates"))
    margin = vector_to_array("rawPrediction")[1].alias("margin")
    curve = IsotonicRegression(featuresCol="margin", predictionCol="score").fit(trees_model.transform(sample.filter("calibrates")).select(margin, "label"))

    scored = trees_model.transform(with_features(texts, lexicon, ["id"]).select("id", array_to_vector("features").alias("features")))
    scored = curve.transform(scored.select("id", margin))
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; labels of one document in five are held out for evaluation."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(~held_out).select("doc_id", "toxic")
    scored = score_toxicity(spark.read.parquet(f"{root}/documents.parquet"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
