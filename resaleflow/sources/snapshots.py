"""The dated listings store: conform, read the newest snapshots, write reruns.

Snapshots are Parquet partitioned by (source, snapshot_date). Reading the
newest snapshot per source is a tiny aggregate over partition values followed
by a partition filter; a rerun of a day overwrites only that day's partitions
(dynamic partition overwrite).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resaleflow.schema import DEFAULT_SOURCES, LISTING_DEFAULTS, LISTING_FIELDS


def conform_listings(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project any listing input to the 21 listing columns, in order.

    Present columns are cast to the listing types (a failed cast gives NULL,
    a NaN price becomes NULL); absent ones take their defaults. Columns named
    in ``keep`` are carried in front unchanged; all others are dropped.
    """
    cols = [F.col(k) for k in keep]
    for name, dtype in LISTING_FIELDS:
        if name in df.columns:
            c = F.col(name).try_cast(dtype)
            if name == "price":
                c = F.nanvl(c, F.lit(None).cast("double"))
        else:
            default = LISTING_DEFAULTS.get(name)
            c = F.lit(default).cast(dtype)
        cols.append(c.alias(name))
    return df.select(*cols)


def latest_snapshots(df: DataFrame, sources: Sequence[str] = DEFAULT_SOURCES, required: bool = True) -> DataFrame:
    """Rows of the newest snapshot_date of each listed source that has rows.

    Fails when none of the listed sources has a snapshot, unless ``required`` is false.
    """
    wanted = df.filter(F.col("source").isin(*sources))
    newest = wanted.groupBy("source").agg(F.max("snapshot_date").alias("_newest"))
    if required and newest.limit(1).count() == 0:
        raise ValueError(f"no snapshot found for sources {list(sources)}")
    # One row per source: the join side is bounded by the number of sources.
    return wanted.join(
        F.broadcast(newest),
        (wanted["source"] == newest["source"]) & (wanted["snapshot_date"] == newest["_newest"]),
        "left_semi",
    )


def read_latest(spark, store_path: str, sources: Sequence[str] = DEFAULT_SOURCES) -> DataFrame:
    """Read the newest snapshot of each listed source from a partitioned store."""
    return latest_snapshots(spark.read.parquet(store_path), sources)


def write_snapshot(df: DataFrame, store_path: str) -> None:
    """Write rows into the store partitioned by (source, snapshot_date).

    Only the partitions present in ``df`` are replaced, so rerunning a day
    replaces that day's snapshot and leaves every other one untouched.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source", "snapshot_date")
        .parquet(store_path)
    )
