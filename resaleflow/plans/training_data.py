"""Out-of-time split and the fitted feature state of the price models.

Everything is fitted on the train split only and applied alike to validation,
test and scoring rows. Fitted state is small by construction (medians per
family, category levels, a 50-term vocabulary) and is kept on the driver as
plain values, like MLlib keeps the labels of a fitted ``StringIndexer``; the
rows themselves never leave the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resaleflow.functions.specs import extract_specs
from resaleflow.functions.text import fold
from resaleflow.operators.ranking import exact_quantile, global_positions
from resaleflow.operators.signals import listing_signals, seller_activity

VAL_FRACTION = 0.15
TEST_FRACTION = 0.15
TOKEN_PATTERN = r"(?U)\b[a-z]{3,}\b"
TFIDF_TERMS = 50
TARGET_SMOOTHING = 20.0
DEFAULT_MEDIANS = {"battery": 85.0, "storage": 128.0, "year": 2021.0, "days": 30.0}
CONDITION_FILL = 2.0

NUMERIC_FEATURES = ["model_year", "storage_gb", "battery_pct", "condition_label", "n_photos",
                    "description_length", "days_since_posted", "city_tier", "seller_n_listings"]
BINARY_FEATURES = ["has_box", "has_warranty", "has_accessories", "has_battery_info",
                   "shipping_available", "is_refurbished", "has_warranty_flag"]


def time_split(corpus: DataFrame, val_fraction: float = VAL_FRACTION, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Add ``t``, ``pos`` and ``split``: oldest rows train, then val, newest test.

    ``t`` is created_at, NULL taking the exact median of the known values.
    Rows are ordered by (t, source, listing_id) with a distributed global rank.
    """
    median = exact_quantile(corpus, "created_at", 0.5)
    t = F.coalesce(F.col("created_at").cast("double"), F.lit(median).cast("double"))
    ranked = global_positions(corpus.withColumn("t", t), ["t", "source", "listing_id"], "pos")
    n = ranked.count()
    n_test = int(math.floor(test_fraction * n))
    n_val = int(math.floor(val_fraction * n))
    split = (
        F.when(F.col("pos") >= n - n_test, F.lit("test"))
        .when(F.col("pos") >= n - n_test - n_val, F.lit("val"))
        .otherwise(F.lit("train"))
    )
    return ranked.withColumn("split", split)


def cv_folds(train: DataFrame, k: int = 3) -> DataFrame:
    """Expanding-window folds over train rows ordered by ``pos``.

    Fold f tests positions [n - (k+1-f) s, n - (k-f) s) with s = n // (k+1) and
    trains on every earlier position; the last test block ends at n.
    """
    n = train.count()
    s = n // (k + 1)
    parts = []
    for f in range(1, k + 1):
        start, end = n - (k + 1 - f) * s, n - (k - f) * s
        role = F.when(F.col("pos") < start, F.lit("train")).when(F.col("pos") < end, F.lit("test"))
        parts.append(train.select(F.lit(f).alias("fold"), "*", role.alias("role")).filter(F.col("role").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def engineered(rows: DataFrame, batch_cols=("split",)) -> DataFrame:
    """Specs, signals and seller counts (within ``batch_cols``) for rows with listing columns."""
    s = extract_specs(rows)
    s = listing_signals(s)
    return seller_activity(s, batch_cols)


def description_tokens(description: Column) -> Column:
    """Folded description words of 3+ letters a-z not touching other word characters."""
    return F.regexp_extract_all(fold(description), F.lit(TOKEN_PATTERN), 0)


@dataclass
class FeatureState:
    """Fitted feature state: fill values, category levels and vocabulary."""

    family_medians: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)
    global_medians: dict[str, float] = field(default_factory=dict)
    family_levels: list[str] = field(default_factory=list)
    color_levels: list[str] = field(default_factory=list)
    vocabulary: list[tuple[str, float]] = field(default_factory=list)
    fitted: bool = False

    def feature_names(self) -> list[tuple[str, str]]:
        """(name, block) of every feature in the fixed order."""
        names = [(n, "numeric") for n in NUMERIC_FEATURES] + [(n, "binary") for n in BINARY_FEATURES]
        names += [(f"fam_{v}", "family") for v in self.family_levels]
        names += [(f"color_{v}", "color") for v in self.color_levels]
        names += [(f"tfidf_{t}", "tfidf") for t, _ in self.vocabulary]
        return names

    def to_json(self) -> dict:
        return {
            "family_medians": {k: list(v) for k, v in self.family_medians.items()},
            "global_medians": self.global_medians,
            "family_levels": self.family_levels,
            "color_levels": self.color_levels,
            "vocabulary": [list(x) for x in self.vocabulary],
        }

    @classmethod
    def from_json(cls, d: dict) -> "FeatureState":
        return cls(
            family_medians={k: tuple(v) for k, v in d["family_medians"].items()},
            global_medians=d["global_medians"],
            family_levels=list(d["family_levels"]),
            color_levels=list(d["color_levels"]),
            vocabulary=[(t, float(i)) for t, i in d["vocabulary"]],
            fitted=True,
        )


def imputation_medians(train: DataFrame) -> DataFrame:
    """Per-family battery and storage medians, plus the '*' row of global fill values.

    Battery (50-100), storage (five sizes) and model year (six years) take few
    distinct values, so Spark's exact ``percentile`` keeps a bounded buffer
    per group and one pass computes every family at once; only the continuous
    listing age uses the distributed ranking.
    """
    per_family = train.groupBy(F.col("family_level").alias("model_family")).agg(
        F.percentile(F.col("battery_pct").cast("double"), 0.5).alias("battery_median"),
        F.percentile(F.col("storage_gb").cast("double"), 0.5).alias("storage_median"),
    ).select(
        "model_family", "battery_median", "storage_median",
        F.lit(None).cast("double").alias("year_median"), F.lit(None).cast("double").alias("days_median"),
        F.lit(None).cast("double").alias("condition_fill"),
    )
    g = global_fill_values(train)
    spark = train.sparkSession
    star = spark.createDataFrame(
        [("*", g["battery"], g["storage"], g["year"], g["days"], CONDITION_FILL)],
        "model_family string, battery_median double, storage_median double, year_median double, "
        "days_median double, condition_fill double",
    )
    return per_family.unionByName(star)


def global_fill_values(train: DataFrame) -> dict[str, float]:
    """Exact global medians over train rows, with defaults when a column has no value."""
    row = train.agg(
        F.percentile(F.col("battery_pct").cast("double"), 0.5).alias("battery"),
        F.percentile(F.col("storage_gb").cast("double"), 0.5).alias("storage"),
        F.percentile(F.col("model_year").cast("double"), 0.5).alias("year"),
    ).first()
    out = {k: (DEFAULT_MEDIANS[k] if row[k] is None else float(row[k])) for k in ("battery", "storage", "year")}
    days = exact_quantile(train, "days_since_posted", 0.5)
    out["days"] = DEFAULT_MEDIANS["days"] if days is None else float(days)
    return out


def fit_feature_state(train: DataFrame, n_terms: int = TFIDF_TERMS) -> FeatureState:
    """Fit fill values, category levels and the TF-IDF vocabulary on train rows."""
    meds = imputation_medians(train).collect()
    st = FeatureState()
    for r in meds:
        if r["model_family"] == "*":
            st.global_medians = {"battery": r["battery_median"], "storage": r["storage_median"],
                                 "year": r["year_median"], "days": r["days_median"], "condition": r["condition_fill"]}
        else:
            st.family_medians[r["model_family"]] = (r["battery_median"], r["storage_median"])
    levels = train.agg(
        F.sort_array(F.collect_set("family_level")).alias("f"), F.sort_array(F.collect_set("color_level")).alias("c")
    ).first()
    st.family_levels = list(levels["f"])
    st.color_levels = list(levels["c"])
    st.vocabulary = [(r["term"], r["idf"]) for r in tfidf_vocabulary(train, n_terms).orderBy("term").collect()]
    st.fitted = True
    return st


def tfidf_vocabulary(train: DataFrame, n_terms: int = TFIDF_TERMS) -> DataFrame:
    """The ``n_terms`` most frequent description words of train rows, with idf and rank."""
    n_docs = train.count()
    # The corpus key names each document, so a retried task recreates the same (document, term) rows.
    doc_key = F.struct("source", "listing_id") if {"source", "listing_id"} <= set(train.columns) else F.struct("*")
    docs = train.select(doc_key.alias("_doc"), description_tokens(F.col("description")).alias("tok"))
    per_doc = docs.select("_doc", F.explode("tok").alias("term")).groupBy("_doc", "term").agg(F.count(F.lit(1)).alias("c"))
    terms = per_doc.groupBy("term").agg(F.sum("c").cast("long").alias("count"), F.count(F.lit(1)).cast("long").alias("df"))
    top = terms.orderBy(F.desc("count"), F.asc("term")).limit(n_terms)
    idf = F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    top = top.withColumn("idf", idf)
    # At most n_terms rows remain, so ranking them on one task is cheap.
    from pyspark.sql import Window

    return top.withColumn("rank", (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))


def impute(rows: DataFrame, st: FeatureState) -> DataFrame:
    """Fill missing battery, storage, year, age and condition from the fitted state."""
    if not st.fitted:
        raise RuntimeError("feature state used before it was fitted")
    fam_bat = F.create_map(*[x for k, v in st.family_medians.items() if v[0] is not None for x in (F.lit(k), F.lit(v[0]))]) \
        if any(v[0] is not None for v in st.family_medians.values()) else None
    fam_sto = F.create_map(*[x for k, v in st.family_medians.items() if v[1] is not None for x in (F.lit(k), F.lit(v[1]))]) \
        if any(v[1] is not None for v in st.family_medians.values()) else None
    g = st.global_medians
    fam = F.col("family_level")

    def lookup(m):
        return F.try_element_at(m, fam) if m is not None else F.lit(None).cast("double")

    return rows.withColumns({
        "battery_pct": F.coalesce(F.col("battery_pct").cast("double"), lookup(fam_bat), F.lit(g["battery"])),
        "storage_gb": F.coalesce(F.col("storage_gb").cast("double"), lookup(fam_sto), F.lit(g["storage"])),
        "model_year": F.coalesce(F.col("model_year").cast("double"), F.lit(g["year"])),
        "days_since_posted": F.coalesce(F.col("days_since_posted").cast("double"), F.lit(g["days"])),
        "condition_label": F.coalesce(F.col("condition_label").cast("double"), F.lit(CONDITION_FILL)),
    })


def one_hot(value: Column, levels: list[str]) -> tuple[Column, Column]:
    """(0-based index or NULL, array of 0/1) of ``value`` among ``levels``."""
    arr = F.array(*[F.lit(v) for v in levels]) if levels else F.array().cast("array<string>")
    pos = F.array_position(arr, value)
    index = F.when(pos > 0, (pos - 1).cast("int"))
    onehot = F.array(*[(value == F.lit(v)).cast("int") for v in levels]) if levels else F.array().cast("array<int>")
    return index, F.coalesce(onehot, F.array(*[F.lit(0) for _ in levels]) if levels else onehot)


def with_tfidf(df: DataFrame, vocabulary: list[tuple[str, float]], description: str = "description",
               out: str = "tfidf") -> DataFrame:
    """Add ``out``: unit-length TF-IDF weights over the vocabulary, in vocabulary order.

    The token array, the raw weights and the norm are each computed once per
    row; a row whose raw weights are all 0 keeps 0.
    """
    if not vocabulary:
        return df.withColumn(out, F.array().cast("array<double>"))
    terms = F.array(*[F.lit(t) for t, _ in vocabulary])
    idfs = F.array(*[F.lit(float(i)) for _, i in vocabulary])
    known = F.filter(description_tokens(F.col(description)), lambda t: t.isin([t for t, _ in vocabulary]))
    # As a lambda's argument the words are found once a row; the optimizer would move a column of them into the loop over terms.
    counts = F.transform(F.array(known), lambda found: F.transform(terms, lambda term: F.size(F.filter(found, lambda t: t == term))))
    x = df.withColumn("_raw", F.zip_with(counts[0], idfs, lambda c, i: c.cast("double") * i))
    x = x.withColumn("_norm", F.sqrt(F.aggregate("_raw", F.lit(0.0), lambda acc, v: acc + v * v)))
    x = x.withColumn(out, F.transform("_raw", lambda v: F.when(F.col("_norm") > 0, v / F.col("_norm")).otherwise(F.lit(0.0))))
    return x.drop("_raw", "_norm")


def feature_columns(rows: DataFrame, st: FeatureState) -> DataFrame:
    """Imputed rows plus one-hot, TF-IDF and the assembled ``features`` array."""
    x = impute(rows, st)
    _, fam_oh = one_hot(F.col("family_level"), st.family_levels)
    _, col_oh = one_hot(F.col("color_level"), st.color_levels)
    x = x.withColumns({"fam_onehot": fam_oh, "color_onehot": col_oh})
    x = with_tfidf(x, st.vocabulary)
    numeric = {
        "model_year": F.col("model_year"), "storage_gb": F.col("storage_gb"), "battery_pct": F.col("battery_pct"),
        "condition_label": F.col("condition_label"), "n_photos": F.col("n_photos_signal").cast("double"),
        "description_length": F.col("description_length").cast("double"),
        "days_since_posted": F.col("days_since_posted"), "city_tier": F.col("city_tier").cast("double"),
        "seller_n_listings": F.col("seller_n_listings").cast("double"),
    }
    binary = {
        "has_box": F.col("has_box").cast("double"), "has_warranty": F.col("has_warranty").cast("double"),
        "has_accessories": F.col("has_accessories").cast("double"),
        "has_battery_info": F.col("has_battery_info").cast("double"),
        "shipping_available": F.col("shipping_available_01").cast("double"),
        "is_refurbished": F.col("is_refurbished_01").cast("double"),
        "has_warranty_flag": F.col("has_warranty_flag_01").cast("double"),
    }
    parts = [F.array(*[numeric[n] for n in NUMERIC_FEATURES]), F.array(*[binary[n] for n in BINARY_FEATURES]),
             F.transform("fam_onehot", lambda v: v.cast("double")),
             F.transform("color_onehot", lambda v: v.cast("double")), F.col("tfidf")]
    return x.withColumn("features", F.concat(*parts))


def target_encoding(train: DataFrame, smoothing: float = TARGET_SMOOTHING) -> DataFrame:
    """Smoothed mean price per model family, plus the '*' global row.

    The global count and mean are one aggregate row, read as two scalars.
    """
    g = train.agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean_price")).first()
    gm = F.lit(g["mean_price"]).cast("double")
    per = train.groupBy("model_family").agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean_price"))
    enc = per.filter(F.col("model_family").isNotNull()).select(
        "model_family", "n", "mean_price",
        ((F.col("n") * F.col("mean_price") + F.lit(smoothing) * gm) / (F.col("n") + F.lit(smoothing))).alias("encoding"),
    )
    spark = train.sparkSession
    star = spark.createDataFrame([("*", g["n"], g["mean_price"], g["mean_price"])],
                                 "model_family string, n long, mean_price double, encoding double")
    return enc.unionByName(star)
