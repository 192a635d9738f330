"""What the weekly snapshots tell about the market over time: selling speed, price index, model upkeep.

All functions take marketplace rows of many snapshots with ``listing_id``,
``snapshot_date``, ``row_seq``, ``model_family`` and, where prices matter,
``price`` and ``storage_gb``. The number of snapshot dates is small (one a week),
so tables with a row per date or per family and date stay small whatever
the number of listings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resaleflow.functions.specs import model_family, storage_gb
from resaleflow.functions.text import blob
from resaleflow.operators.ranking import cut_lineage, grouped_percentiles, percentiles_of_counts
from resaleflow.plans.corpus import MAX_PRICE, MIN_PRICE
from resaleflow.plans.reference_model import BAND_PROBS, decode_point, log_price

ALL = "*"
FOUR_WEEKS = 28


def priced_phones(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rows of a recognised phone model in the sane price band, with ``model_family``, ``storage_gb`` and the columns ``keep``."""
    text = blob(F.col("title"), F.col("description"))
    found = rows.select("listing_id", "snapshot_date", "row_seq", "price", model_family(text).alias("model_family"),
                        storage_gb(text).alias("storage_gb"), *keep)
    return found.filter(F.col("model_family").isNotNull() & F.col("price").between(MIN_PRICE, MAX_PRICE))


def time_to_sell(rows: DataFrame) -> DataFrame:
    """Per model family, how fast listings sell, by the product-limit estimate of Kaplan and Meier (1958).

    A listing that is gone before the last snapshot counts as sold on the first
    snapshot without it. One that is still there is unsold so far and
    counts among the open listings up to its age. Listings of the very first
    snapshot are left out, as their start is unknown.
    """
    dates = rows.select("snapshot_date").distinct()
    # One row per snapshot date, in date order.
    dates = dates.select("snapshot_date", F.lead("snapshot_date").over(Window.orderBy("snapshot_date")).alias("next_date"),
                         F.min("snapshot_date").over(Window.partitionBy()).alias("first_of_all"))
    spans = rows.groupBy("listing_id").agg(
        F.min("snapshot_date").alias("first_date"), F.max("snapshot_date").alias("last_date"),
        F.max_by("model_family", F.struct("snapshot_date", "row_seq")).alias("model_family"))
    spans = spans.join(F.broadcast(dates), spans["last_date"] == dates["snapshot_date"])
    spans = spans.filter(F.col("model_family").isNotNull() & (F.col("first_date") > F.col("first_of_all")))
    days = F.date_diff(F.coalesce("next_date", "last_date"), "first_date")
    ages = spans.groupBy("model_family", days.alias("days")).agg(
        F.count(F.lit(1)).alias("n"), F.count("next_date").alias("sold"))

    # One row per family and age in weeks from here on.
    older = Window.partitionBy("model_family").orderBy(F.desc("days"))
    younger = Window.partitionBy("model_family").orderBy("days")
    ages = ages.withColumn("open", F.sum("n").over(older))
    ages = ages.withColumn("unsold_share", F.product(1 - F.col("sold") / F.col("open")).over(younger))
    sale = F.col("sold") > 0
    return ages.groupBy("model_family").agg(
        F.sum("n").alias("n_listings"), F.sum("sold").alias("n_sold"),
        (1 - F.coalesce(F.min(F.when(sale & (F.col("days") <= FOUR_WEEKS), F.col("unsold_share"))), F.lit(1.0))).alias("sold_in_4_weeks"),
        F.min(F.when(sale & (F.col("unsold_share") <= 0.5 + 1e-9), F.col("days"))).alias("median_days"))


def price_index(phones: DataFrame) -> DataFrame:
    """A chained price index per model family and for all phones ('*'), 100 on the first date.

    Phones are compared within cells of equal family and storage only. The
    index moves by the mean change of log price over the cells that have
    listings on both of two successive dates, weighted by their share of
    listings. So a week in which more cheap phones are on sale leaves it as it is.
    """
    daily = phones.groupBy("snapshot_date", "listing_id").agg(
        F.max_by(F.struct("model_family", "storage_gb", "price"), "row_seq").alias("p")).select("snapshot_date", "p.*")
    grouped = daily.withColumn("group", F.explode(F.array("model_family", F.lit(ALL))))
    cells = grouped.groupBy("group", "snapshot_date", "model_family", F.coalesce("storage_gb", F.lit(-1)).alias("storage")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.ln("price")).alias("level"))
    medians = grouped_percentiles(grouped, ["group", "snapshot_date"], "price", {"median_price": 0.5})
    by_date = Window.partitionBy("group").orderBy("snapshot_date")
    totals = medians.withColumns({"before": F.lag("snapshot_date").over(by_date), "n_before": F.lag("n").over(by_date)})

    now = cells.join(totals.select("group", "snapshot_date", "before", "n_before", F.col("n").alias("n_now")), ["group", "snapshot_date"])
    earlier = cells.select("group", "model_family", "storage", F.col("snapshot_date").alias("before"),
                           F.col("n").alias("cell_before"), F.col("level").alias("level_before"))
    weight = F.col("n") / F.col("n_now") + F.col("cell_before") / F.col("n_before")
    moves = now.join(earlier, ["group", "model_family", "storage", "before"]).groupBy("group", "snapshot_date").agg(
        (F.sum(weight * (F.col("level") - F.col("level_before"))) / F.sum(weight)).alias("change"))
    chained = F.sum(F.coalesce("change", F.lit(0.0))).over(by_date)
    return totals.join(moves, ["group", "snapshot_date"], "left").select(
        F.col("group").alias("model_family"), "snapshot_date", "n", "median_price", (100 * F.exp(chained)).alias("price_index"))


def bands_by_date(phones: DataFrame, dates: list) -> DataFrame:
    """For every date, the family price bands fitted on each listing's last row before that date.

    Columns: model_family ('*' for all), fit_date, n, z10, z50, z90. A listing
    changes the fitted prices only when it appears or when its price or model
    changes, so the snapshots are reduced to signed changes of (family, price)
    counts, which add up to the counts of every date in one pass.
    """
    daily = phones.groupBy("listing_id", "snapshot_date").agg(F.max_by(F.struct("model_family", "price"), "row_seq").alias("now"))
    # A listing has one row per snapshot at most.
    before = F.lag("now").over(Window.partitionBy("listing_id").orderBy("snapshot_date"))
    changed = daily.withColumn("before", before).filter(~F.col("now").eqNullSafe(F.col("before")))
    signed = F.array(F.struct(F.col("now").alias("p"), F.lit(1).alias("change")), F.struct(F.col("before").alias("p"), F.lit(-1).alias("change")))
    changes = changed.select("snapshot_date", F.inline(signed)).filter(F.col("p").isNotNull())
    changes = changes.groupBy("snapshot_date", "p").agg(F.sum("change").alias("change"))

    later = F.filter(F.array(*[F.lit(d) for d in dates]).cast("array<date>"), lambda d: d > F.col("snapshot_date"))
    counts = changes.select("p.*", "change", F.explode(later).alias("fit_date"))
    counts = counts.withColumn("model_family", F.explode(F.array("model_family", F.lit(ALL))))
    counts = counts.groupBy("fit_date", "model_family", log_price(F.col("price")).alias("z")).agg(F.sum("change").alias("times"))
    return percentiles_of_counts(counts.filter(F.col("times") > 0), ["fit_date", "model_family"], "z", "times", BAND_PROBS)


def walk_forward(phones: DataFrame) -> DataFrame:
    """Per snapshot date, the error of a model fitted on all earlier snapshots on the listings new that day.

    ``frozen_mae`` is the error on the same listings of the first date's model, so the gap to ``mae`` is what
    fitting it anew every week is worth.
    """
    dates = sorted(r[0] for r in phones.select("snapshot_date").distinct().collect())
    first = phones.groupBy("listing_id").agg(
        F.min_by(F.struct("snapshot_date", "model_family", "price"), F.struct("snapshot_date", "row_seq")).alias("p")).select("p.*")
    tested = first.filter(F.col("snapshot_date") > F.lit(dates[0] if dates else None))
    earliest = tested.agg(F.min("snapshot_date")).first()[0]
    # A row per date and family, read several times below.
    bands = cut_lineage(bands_by_date(phones, dates))

    def with_bands(rows: DataFrame, fitted: DataFrame, keys: list[str], mark: str) -> DataFrame:
        """Add the family's band, or that of all phones for a family not seen by then."""
        band = F.struct("n", *BAND_PROBS)
        own = fitted.filter(F.col("model_family") != ALL).select(*keys, "model_family", band.alias("_own"))
        everything = fitted.filter(F.col("model_family") == ALL).select(*keys, band.alias("_all"))
        joined = rows.join(own, [*keys, "model_family"], "left")
        joined = joined.join(everything, keys)
        return joined.withColumn(mark, F.coalesce("_own", "_all")).withColumn(f"{mark}_n", F.col("_all.n")).drop("_own", "_all")

    frozen = bands.filter(F.col("fit_date") == F.lit(earliest)).withColumn("one", F.lit(1))
    scored = with_bands(tested.withColumns({"fit_date": F.col("snapshot_date"), "one": F.lit(1)}), bands, ["fit_date"], "band")
    scored = with_bands(scored, frozen, ["one"], "frozen")
    error = F.abs(F.col("price") - decode_point(F.col("band.z50")))
    # Compared as logs, a price equal to a bound counts as inside whatever the rounding of exp.
    inside = log_price(F.col("price")).between(F.col("band.z10"), F.col("band.z90"))
    return scored.groupBy("snapshot_date").agg(
        F.first("band_n").alias("n_train"), F.count(F.lit(1)).alias("n_test"), F.avg(error).alias("mae"),
        (100 * F.avg(error / F.col("price"))).alias("mape"), F.avg(inside.cast("double")).alias("coverage"),
        F.avg(F.abs(F.col("price") - decode_point(F.col("frozen.z50")))).alias("frozen_mae"))
