"""A growing history of every listing: each change of title, description or price, and how long it held.

The history is a table with one row per version of a listing. A run reads only the snapshots that are newer than
what the table knows and the versions that still hold. Versions that have ended are written once and never again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resaleflow.operators.validate import validate_listings
from resaleflow.sources.versions import VersionedTable

LISTING = ["source", "listing_id"]
CONTENT = ["title", "description", "price"]
#: As stored; a versioned table has a column ``version`` of its own.
COLUMNS = [*LISTING, "number", "valid_from", "valid_to", "last_seen", *CONTENT]
#: An id that stands for many different items.
SHARED_ID = "ebay-unknown"
#: The part of the table with the versions that still hold.
CURRENT = "current"


def sightings(rows: DataFrame) -> DataFrame:
    """One row per listing and snapshot: the first valid one."""
    valid = validate_listings(rows).filter(F.col("listing_id") != SHARED_ID)
    first = valid.groupBy(*LISTING, "snapshot_date").agg(F.min_by(F.struct(*CONTENT), "row_seq").alias("seen"))
    return first.select(*LISTING, "snapshot_date", "seen.*")


def versions(seen: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """The versions that follow from later sightings of listings whose last known versions are ``current``.

    A version lasts until a sighting differs from it; snapshots without the listing end nothing.
    """
    events = seen.select(*LISTING, F.lit(None).cast("int").alias("number"), F.col("snapshot_date").alias("valid_from"),
                         F.col("snapshot_date").alias("last_seen"), *CONTENT)
    if current is not None:
        events = events.unionByName(current.drop("valid_to"))
    # A listing has one row per snapshot at most.
    in_order = Window.partitionBy(*LISTING).orderBy("valid_from")
    content = F.struct(*CONTENT)
    events = events.withColumn("before", F.lag(content).over(in_order))
    changed = F.col("before").isNotNull() & ~content.eqNullSafe(F.col("before"))
    number = F.coalesce(F.first("number").over(in_order), F.lit(1)) + F.sum(changed.cast("int")).over(in_order)
    spans = events.withColumn("number", number.cast("int")).groupBy(*LISTING, "number").agg(
        F.min("valid_from").alias("valid_from"), F.max("last_seen").alias("last_seen"), F.min_by(content, "valid_from").alias("c"))
    until = F.lead("valid_from").over(Window.partitionBy(*LISTING).orderBy("number"))
    return spans.select("*", "c.*", until.alias("valid_to")).select(*COLUMNS)


def add_snapshots(history: VersionedTable, rows: DataFrame) -> None:
    """Add the snapshots of ``rows`` that are newer than the source's last one in the history, in one step.

    Snapshots that the history has already are skipped, so a rerun changes nothing.
    """
    current = history.read([CURRENT])
    if current is not None:
        known = current.groupBy("source").agg(F.max("last_seen").alias("known_until"))
        rows = rows.join(known, "source", "left").filter(F.col("known_until").isNull() | (F.col("snapshot_date") > F.col("known_until")))
        rows = rows.drop("known_until")
    seen = sightings(rows)
    if current is not None and seen.isEmpty():
        return
    ended = f"ended-{uuid.uuid4().hex[:12]}"
    history.replace(versions(seen, current), F.when(F.col("valid_to").isNull(), F.lit(CURRENT)).otherwise(F.lit(ended)))


def read_history(history: VersionedTable) -> DataFrame:
    """One row per version of a listing, numbered from 1."""
    return history.read().select(*COLUMNS).withColumnRenamed("number", "version")
