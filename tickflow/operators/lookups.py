"""Joins of large tables with lookup tables whose keys may be very unevenly used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1000


def join_counted(rows: DataFrame, lookup: DataFrame, key: str, uses: str, broadcast_rows: int = 0) -> DataFrame:
    """Inner join of ``rows`` with ``lookup``, which has one row per ``key`` and the number of its ``uses``.

    Fewer than a thousand keys can each hold more than a thousandth of all uses. Their
    entries are broadcast, so that no hot key is gathered in one task; all others meet in
    a shuffle on the key. A lookup table of at most ``broadcast_rows`` rows is broadcast
    whole. ``lookup`` is read several times and should be stored. Rows without an entry,
    or with a null key, are left out.
    """
    size = lookup.agg(F.count("*").alias("entries"), F.sum(uses).alias("total")).first()
    if size.entries <= broadcast_rows:
        return rows.join(F.broadcast(lookup.drop(uses)), key)
    is_hot = F.col(uses) * HOT_SHARE > (size.total or 0)
    hot = F.broadcast(lookup.filter(is_hot).drop(uses))
    rare = rows.join(F.broadcast(lookup.filter(is_hot).select(key)), key, "left_anti")
    return rows.join(hot, key).unionByName(rare.join(lookup.filter(~is_hot).drop(uses), key))
