"""A training corpus from raw documents, in five stages.

Rejects documents of low quality, keeps one of each group of near duplicates, takes out
documents with benchmark passages, mixes the sources to their target weights and deals
the result into shards of equal size.

Every stage keeps the columns of the documents, whatever their names; the last adds
``old_shard``, ``shard`` and ``slot`` in place of columns named so. Documents without text
fail the quality rules. A null source counts as a source, repeated rows count again (but
near-duplicate grouping knows documents by their id), and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.decontamination import drop_contaminated
from tickflow.llm.mixing import mix_sources, repeat_documents, word_count
from tickflow.llm.near_duplicates import drop_near_duplicates
from tickflow.llm.quality import quality_verdicts, trusted_documents
from tickflow.llm.sharding import reshard, rewrite_shards
from tickflow.llm.storage import Workspace

OLD_SHARDS, SHARDS = 16, 24


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules.

    The verdicts are stored first: a filter on them would be pushed down through all
    the expressions that they come from, which takes the optimizer very long.
    """
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    judged = quality_verdicts(rows, trusted_documents(spark, sf_dir)).select("row", "kept")
    return Workspace(spark, "quality").keep(judged).filter("kept").select("row.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet").select("item_id", "text"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    rows = docs.select("doc_id", "source", word_count("text").alias("words"), F.struct(*docs.columns).alias("row"))
    return repeat_documents(mix_sources(rows, size_col="words"), ["row"]).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and their place in it, as the rewritten shards store them."""
    old = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % OLD_SHARDS
    return rewrite_shards(reshard(docs, old, SHARDS, OLD_SHARDS), Workspace(spark, "shards").folder)


STAGES = [("quality", keep_good), ("near duplicates", keep_distinct), ("decontamination", keep_unseen), ("mixing", mix), ("sharding", shard)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each reads what the one before it wrote."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = work.keep(stage(spark, docs, sf_dir))
    return docs
