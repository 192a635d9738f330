"""Whether the phones that the deal score called buys really sold sooner than the others."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resaleflow.functions.specs import battery_pct
from resaleflow.functions.text import blob
from resaleflow.operators.ranking import cut_lineage, group_positions
from resaleflow.operators.risk import assess_risk
from resaleflow.plans import scoring as SC
from resaleflow.plans.market_history import ALL, FOUR_WEEKS, bands_by_date
from resaleflow.plans.reference_model import BAND_PROBS, decode_interval

#: Columns that phones need beside those of the price model.
RISK_COLUMNS = ["title", "description", "n_photos", "seller_id"]


def past_decisions(phones: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Each listing that was new on one of ``dates``, judged by the model fitted on all earlier snapshots.

    Columns: listing_id, snapshot_date, decision and margin.
    """
    columns = ["snapshot_date", "model_family", "price", *RISK_COLUMNS]
    first = phones.groupBy("listing_id").agg(F.min_by(F.struct(*columns), F.struct("snapshot_date", "row_seq")).alias("p"))
    first = first.select("listing_id", "p.*").filter(F.col("snapshot_date").isin(dates))
    # A row per date and family, read twice.
    bands = cut_lineage(bands_by_date(phones, dates)).withColumnRenamed("fit_date", "snapshot_date")
    band = F.struct(*BAND_PROBS)
    own = bands.filter(F.col("model_family") != ALL).select("snapshot_date", "model_family", band.alias("own"))
    everything = bands.filter(F.col("model_family") == ALL).select("snapshot_date", band.alias("everything"))
    priced = first.join(own, ["snapshot_date", "model_family"], "left").join(everything, "snapshot_date")
    priced = priced.withColumn("band", F.coalesce("own", "everything"))
    priced = priced.withColumns(decode_interval(F.col("band.z50"), F.col("band.z10"), F.col("band.z90"), 0.0))
    judged = assess_risk(priced.withColumn("battery_pct", battery_pct(blob(F.col("title"), F.col("description")))))
    margin = SC.margin(F.col("price"), F.col("predicted_price"))
    sure = SC.confidence(F.col("predicted_price"), F.col("price_low"), F.col("price_high"))
    return judged.select("listing_id", "snapshot_date", SC.decision(SC.composite(margin, sure, F.col("risk_score"))).alias("decision"),
                         margin.alias("margin"))


def deal_backtest(phones: DataFrame, sightings: DataFrame, days: int = FOUR_WEEKS) -> DataFrame:
    """Per decision, how many listings were gone ``days`` days later, and their median margin.

    ``phones`` are priced phones with ``RISK_COLUMNS``; ``sightings`` (listing_id, snapshot_date) are all rows of the marketplace,
    valid or not. Only dates with a snapshot that much later are judged, and none before the second, which has the first model.
    """
    dates = sorted(r[0] for r in phones.select("snapshot_date").distinct().collect())
    newest = sightings.agg(F.max("snapshot_date")).first()[0]
    dates = [d for d in dates[1:] if d + dt.timedelta(days=days) <= newest]
    last = sightings.groupBy("listing_id").agg(F.max("snapshot_date").alias("last_date"))
    sold = F.date_diff("last_date", "snapshot_date") < days
    judged = cut_lineage(past_decisions(phones, dates).join(last, "listing_id").select("listing_id", "decision", "margin", sold.alias("sold")))
    totals = judged.groupBy("decision").agg(F.count(F.lit(1)).alias("n_listings"), F.count_if("sold").alias("n_sold"))
    # Ranked over range partitions, as a decision may hold most listings.
    ranked = group_positions(judged, ["decision"], ["margin", "listing_id"]).join(F.broadcast(totals), "decision")
    middle = ranked.filter(F.col("position").isin(F.floor((F.col("n_listings") + 1) / 2), F.floor(F.col("n_listings") / 2) + 1))
    return middle.groupBy("decision", "n_listings", "n_sold").agg(F.avg("margin").alias("median_margin")).select(
        "decision", "n_listings", "n_sold", (F.col("n_sold") / F.col("n_listings")).alias("sold_share"), "median_margin")
