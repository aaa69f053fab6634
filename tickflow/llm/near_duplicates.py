"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its distinct five-word shingles. One hash function
sorts a set's members into bins, and the smallest member of each bin is the
signature; an empty bin borrows from the first filled bin of its own fixed random
order (optimal densification), so short texts have full signatures too. Runs of
bins form bands, and documents that agree on a band share a bucket.

A bucket's documents are compared with one hub instead of with each other, so the
number of pairs grows with the bucket, not with its square. The hub is the document
with the most company over all buckets, as the original of a group of copies has
more in common with each copy than two copies have. Documents that their hub did
not draw in meet another hub in the next round, until a round adds no link. Then the
few that share a bucket but not a group are compared with all others of the bucket, in
blocks, so no link between them is lost. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.graph import connected_components
from tickflow.llm.hashing import STEP, mix, shingles
from tickflow.llm.storage import Workspace


#: A block of documents that are compared with those of another holds about this much.
BLOCK_TEXTS, BLOCK_SHINGLES = 256, 1_000_000


@lru_cache(maxsize=4)
def probe_orders(bins: int) -> np.ndarray:
    """For each bin, the fixed random order in which it looks for a filled bin."""
    random = np.random.default_rng(bins)
    return np.stack([random.permutation(bins) for _ in range(bins)])


def signature(members: np.ndarray, bins: int) -> np.ndarray:
    """The smallest member in each bin, for sorted distinct members (one at least)."""
    edges = np.array([(i << 64) // bins for i in range(bins)], np.uint64)
    starts = np.searchsorted(members, edges)
    filled = np.diff(starts, append=len(members)) > 0
    lowest = members[np.minimum(starts, len(members) - 1)]
    empty = np.flatnonzero(~filled)
    for probes in (16, bins):  # a few probes fill most bins
        orders = probe_orders(bins)[empty, :probes]
        hits = filled[orders]
        found = hits.any(axis=1)
        lowest[empty[found]] = lowest[orders[found, hits[found].argmax(axis=1)]]
        empty = empty[~found]
    return lowest


def band_keys(members: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One bucket key for each band of the signature."""
    values = signature(members, bands * rows).reshape(bands, rows)
    keys = np.arange(bands, dtype=np.uint64)
    for i in range(rows):
        keys = mix(keys * STEP + values[:, i])
    return keys.view(np.int64)


def _signatures(width: int, bands: int, rows: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, keys = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                members = shingles(text.as_py(), width)
                sizes.append(len(members))
                sets.append(xxhash.xxh3_128_digest(members.tobytes()))
                keys.append(band_keys(members, bands, rows) if len(members) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "members", "buckets"],
            )

    return run


def _confirmed(width: int, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub_id, hub = None, None
        for batch in batches:
            same = []
            for a, b, text_a, text_b in zip(batch["a"].to_pylist(), batch["b"], batch["text_a"], batch["text_b"]):
                if hub is None or a != hub_id:  # pairs come sorted by hub
                    hub_id, hub = a, shingles(text_a.as_py().encode(), width)
                other = shingles(text_b.as_py().encode(), width)
                common = len(np.intersect1d(hub, other, assume_unique=True))
                same.append(100 * common >= percent * (len(hub) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    return run


def _met(width: int, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, strays = None, []
        for batch in batches:
            links = []
            rows = zip(*(batch[x].to_pylist() for x in ("cell", "met", "node", "root", "stray")), batch["text"].cast(pa.binary()))
            for own_cell, met, node, root, stray, text in rows:
                if own_cell != cell:  # cells come sorted, their strays first
                    cell, strays = own_cell, []
                members = shingles(text.as_py(), width)
                if not met:
                    strays.append((node, root, members))
                    continue
                for other, other_root, others in strays:
                    small, large = sorted((len(members), len(others)))
                    if root == other_root or stray and node < other or 100 * small < percent * large:
                        continue
                    common = len(np.intersect1d(members, others, assume_unique=True))
                    if 100 * common >= percent * (small + large - common):
                        links.append((node, other))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], batch["node"].type) for k in (0, 1)], names=["a", "b"])

    return run


def _cells(entries: DataFrame, stars: DataFrame | None) -> DataFrame:
    """Documents that must still meet because they share a bucket but not a group.

    A bucket's strays are those outside the group of its best hub. They are cut into
    blocks, and so are all of the bucket's documents; a cell is one block of each, so it
    fits a task however large the bucket is.
    """
    rooted = entries.withColumn("root", F.col("node")) if stars is None else _rooted(entries, stars, "node", "root")
    rooted = rooted.select("bucket", "node", "n_shingles", "root", "rank")
    stray = F.col("root") != F.col("best.root")
    best = rooted.groupBy("bucket").agg(F.max(F.struct("rank", "root")).alias("best"), F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high")
    rooted = rooted.join(best.select("bucket", "best"), "bucket").select("bucket", "node", "n_shingles", "root", stray.alias("stray"))
    blocks = lambda chosen: F.ceil(F.greatest(F.count(F.when(chosen, 1)) / BLOCK_TEXTS, F.sum(F.when(chosen, F.col("n_shingles"))) / BLOCK_SHINGLES))
    sizes = rooted.groupBy("bucket").agg(blocks(F.col("stray")).alias("rows"), blocks(F.lit(True)).alias("columns"))
    dealt = rooted.join(sizes, "bucket").withColumn("deal", F.xxhash64("node"))
    cell = lambda row, column: F.xxhash64("bucket", row, column).alias("cell")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    asking = dealt.filter("stray").withColumn("other", every("columns")).select(cell(F.expr("pmod(deal, rows)"), F.col("other")), F.lit(False).alias("met"), "node", "root", "stray")
    meeting = dealt.withColumn("other", every("rows")).select(cell(F.col("other"), F.expr("pmod(deal, columns)")), F.lit(True).alias("met"), "node", "root", "stray")
    return asking.union(meeting)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75, bands: int = 80, rows: int = 7) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union.

    Returns one row per row of ``docs``: the id, ``n_shingles``, ``component_id``
    (the smallest id that links lead to, its own included) and ``kept`` (true for
    that smallest one). With 80 bands of 7 rows, a pair at exactly 75 % shares no
    bucket once in 90,000 times, and one at 33 % shares any once in 29 times.

    A null or empty text, or one of white space only, has no shingles and is linked
    with nothing. A null id takes no part: its component is null and it is kept.
    Rows that repeat an id count as one document. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    signed = work.keep(source.mapInArrow(_signatures(width, bands, rows), f"id {kind}, n_shingles long, members binary, buckets array<long>"))

    # Copies with equal sets are linked through the smallest id among them.
    sets = work.keep(
        signed.filter("n_shingles > 0 and id is not null")
        .groupBy("members")
        .agg(F.min(F.struct("id", "n_shingles", "buckets")).alias("first"))
        .select("members", F.col("first.id").alias("node"), "first.n_shingles", "first.buckets")
    )
    entries = sets.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    crowded = entries.groupBy("bucket").agg(F.count("*").alias("company")).filter("company > 1")
    entries = work.keep(entries.join(crowded, "bucket"))
    company = entries.groupBy("node").agg(F.sum("company").alias("company"))
    texts = work.keep(source.join(company.select(F.col("node").alias("id")), "id", "left_semi").filter("text is not null"))
    entries = work.keep(entries.drop("company").join(company, "node").withColumn("rank", F.struct("company", "node", "n_shingles")).drop("company"))

    stars = None  # links from the nodes found so far to the roots of their groups
    hubs = work.keep(entries.groupBy("bucket").agg(F.max("rank").alias("hub")))
    for turn in count():
        close = 100 * F.least("n_shingles", "hub.n_shingles") >= percent * F.greatest("n_shingles", "hub.n_shingles")
        pairs = entries.join(hubs, "bucket").filter((F.col("node") != F.col("hub.node")) & close)
        if turn == 0:  # at first each document meets only the best of its hubs, which settles most large groups
            pairs = pairs.groupBy("node").agg(F.max("hub").alias("hub"))
        pairs = pairs.select(F.col("hub.node").alias("a"), F.col("node").alias("b")).distinct()
        if stars is not None:
            pairs = _apart(pairs, stars)
        pairs = pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a").select("a", "b", "text_a", "text_b")
        found = work.keep(pairs.mapInArrow(_confirmed(width, percent), f"a {kind}, b {kind}"))
        if not found.isEmpty():
            stars = connected_components(found if stars is None else found.union(stars), work)
        elif turn:
            break
        if turn == 0:
            continue
        # The next hub of a bucket is the next in rank that is not in the last hub's group.
        rest = entries.join(hubs, "bucket").filter("rank < hub").withColumn("hub_node", F.col("hub.node"))
        rest = _rooted(_rooted(rest, stars, "node", "root"), stars, "hub_node", "hub_root").filter("root <> hub_root")
        hubs = work.keep(rest.groupBy("bucket").agg(F.max("rank").alias("hub")))

    cells = work.keep(_cells(entries, stars)).join(texts.toDF("node", "text"), "node")
    found = work.keep(cells.repartition("cell").sortWithinPartitions("cell", "met").mapInArrow(_met(width, percent), f"a {kind}, b {kind}"))
    if not found.isEmpty():
        stars = connected_components(found if stars is None else found.union(stars), work)

    roots = sets.select("members", "node")
    roots = _rooted(roots, stars, "node", "component_id") if stars is not None else roots.withColumn("component_id", F.col("node"))
    result = signed.select("id", "n_shingles", "members").join(roots.select("members", "component_id"), "members", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return result.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def _rooted(df: DataFrame, stars: DataFrame, column: str, name: str) -> DataFrame:
    """``df`` with the root of the group that the node in ``column`` belongs to."""
    found = df.join(stars.select(F.col("node").alias("_node"), F.col("root").alias("_root")), F.col(column) == F.col("_node"), "left")
    return found.withColumn(name, F.coalesce("_root", column)).drop("_node", "_root")


def _apart(pairs: DataFrame, stars: DataFrame) -> DataFrame:
    """The pairs whose two nodes are not yet in one group."""
    return _rooted(_rooted(pairs, stars, "a", "root_a"), stars, "b", "root_b").filter("root_a <> root_b").select("a", "b")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that are alone or the smallest id of their group, with all columns."""
    found = near_duplicates(docs, id_col, text_col)
    gone = found.filter("not kept").select(id_col).distinct()
    return docs.join(gone.toDF("_gone"), F.col(id_col) == F.col("_gone"), "left_anti")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
