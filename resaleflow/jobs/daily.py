"""The daily run: from stored pages to a refreshed listings store, fair prices and ranked deals.

The three collectors' snapshots join the listings store in one step, so readers never see a day
that is half written. Running the same day again replaces its snapshots and gives the same result.
"""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleflow.jobs.scoring import BATCH, price_and_risk
from resaleflow.jobs.sources import read_captures
from resaleflow.operators.accessories import drop_accessories
from resaleflow.operators.ranking import cut_lineage, group_positions
from resaleflow.operators.validate import validation_audit
from resaleflow.plans import scoring as SC
from resaleflow.plans.training_context import TrainingContext
from resaleflow.session import job_dir
from resaleflow.sources import captures as CP
from resaleflow.sources.tables import read_table
from resaleflow.sources.versions import VersionedTable

log = logging.getLogger(__name__)


def snapshot_name() -> Column:
    """The part of the store that a row belongs to: its source and date."""
    return F.concat_ws(" ", "source", F.col("snapshot_date").cast("string"))


def collected_listings(captures: DataFrame) -> DataFrame:
    """Valid listings of all stored pages, each source dated by its latest capture. Unreadable pages give none.

    Logs a warning for a source that loses over a quarter of its rows to validation.
    """
    parts = []
    for source, parse, dated in (("wallapop", CP.search_item_rows, CP.listings_from_search_json),
                                 ("ebay", CP.sold_card_rows, CP.listings_from_sold_html), ("backmarket", CP.jsonld_rows, CP.listings_from_jsonld)):
        parsed = parse(captures.filter(F.col("source") == source))
        for row in validation_audit(parsed, ["source"]).filter("warn").collect():
            log.warning("%s: %d of %d collected rows are invalid", source, row["n_in"] - row["n_kept"], row["n_in"])
        parts.append(dated(captures))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def open_store(spark: SparkSession, data_dir: str, path: str) -> VersionedTable:
    """The listings store at ``path``; a new one starts with the given snapshots."""
    store = VersionedTable(spark, path)
    if store.read() is None:
        store.replace(read_table(spark, data_dir, "listing_snapshots"), snapshot_name())
    return store


def daily_deal_run(spark: SparkSession, data_dir: str, work: str | None = None, top: int = 10) -> DataFrame:
    """Store what was collected, refresh the fair prices and rank the marketplace phones just collected.

    ``work`` holds the listings store and, in a folder per run, the refreshed corpus and the reports. A later run
    with the same folder goes on from its store.
    """
    work = work or job_dir(spark, "daily")
    store = open_store(spark, data_dir, os.path.join(work, "listings"))
    columns = store.read().columns
    found = cut_lineage(collected_listings(read_captures(spark, data_dir)))
    missing = {c: F.lit(None).cast(t) for c, t in store.read().dtypes if c not in found.columns}
    store.replace(found.withColumns(missing).select(columns), snapshot_name())

    ctx = TrainingContext(spark, data_dir, {"listing_snapshots": store.read()})
    run = os.path.join(work, "runs", uuid.uuid4().hex[:12])
    ctx.corpus.write.parquet(os.path.join(run, "corpus"))
    phones = drop_accessories(found.filter(F.col("source") == "wallapop"))
    scored = SC.score_deals(price_and_risk(phones, ctx.band_model), keep=BATCH)
    ranked = cut_lineage(group_positions(scored, BATCH, [-F.col("investment_score"), F.col("listing_id")]))
    SC.write_deal_reports(ranked, BATCH, os.path.join(run, "reports"), top, {"job": "daily_deal_run"})
    return ranked.select(*BATCH, "position", *SC.DEAL_COLUMNS)
