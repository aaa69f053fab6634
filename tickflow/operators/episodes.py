"""Volatile periods and alarms as whole episodes instead of single seconds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions import epoch_seconds
from tickflow.operators.ordering import positions


def spike_episodes(outcomes: DataFrame) -> DataFrame:
    """Runs of successive spike seconds and of alarm seconds, and how they overlap.

    ``outcomes`` has a row's ``label`` and ``predicted`` label; one such row is enough to
    mark its second, and rows without a time are left out. A missed spike and a false
    alarm overlap nothing. ``delay_s`` says how long after its start an episode first met
    one of the other kind.

    Each second also reports to the next one, so that one aggregation tells where common
    runs begin. Within a run, a second's place in the sorted rows grows as fast as the
    time, so their difference names the run, however long a product's history is.
    """
    marks = outcomes.select(
        "product_id", epoch_seconds("window_end_ts").alias("second"), (F.col("label") == 1).alias("spike"), (F.col("predicted") == 1).alias("alarm")
    ).where("second IS NOT NULL AND (spike OR alarm)")
    marks = marks.select("product_id", "second", "spike", "alarm", F.explode(F.array(F.lit(0), F.lit(1))).alias("later"))
    now, before = F.col("later") == 0, F.col("later") == 1
    seconds = marks.groupBy("product_id", (F.col("second") + F.col("later")).alias("second")).agg(
        F.max(now & F.col("spike")).alias("spike"),
        F.max(now & F.col("alarm")).alias("alarm"),
        (F.max(before & F.col("spike")) & F.max(before & F.col("alarm"))).alias("shared_before"),
    )
    kinds = F.array_compact(F.array(F.when(F.col("spike"), F.lit("spike")), F.when(F.col("alarm"), F.lit("alarm"))))
    seconds = seconds.select("product_id", "second", F.explode(kinds).alias("kind"), F.coalesce(F.col("spike") & F.col("alarm"), F.lit(False)).alias("shared"), "shared_before")
    placed = positions(seconds, ["product_id", "kind", "second"])
    runs = placed.groupBy("product_id", "kind", (F.col("second") - F.col("pos")).alias("run")).agg(
        F.min("second").alias("start"),
        F.max("second").alias("end"),
        F.count(F.lit(1)).alias("seconds"),
        F.count_if(F.col("shared") & ~F.coalesce("shared_before", F.lit(False))).alias("overlaps"),
        F.count_if("shared").alias("shared_seconds"),
        F.min(F.when(F.col("shared"), F.col("second"))).alias("met"),
    )
    return runs.select(
        "product_id",
        "kind",
        F.timestamp_seconds("start").alias("start_ts"),
        F.timestamp_seconds("end").alias("end_ts"),
        "seconds",
        "overlaps",
        "shared_seconds",
        (F.col("met") - F.col("start")).alias("delay_s"),
    )
