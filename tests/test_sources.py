"""Source parsers against plain-Python readings of the stored payloads."""

from __future__ import annotations

import csv
import io
import json
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from resaleflow.plans.corpus import build_training_corpus
from resaleflow.sources.price_csv import price_csv_listings
from resaleflow.sources.resale_csv import resale_listings

RESALE_SCHEMA = ("row_index long, title string, price string, condition string, last_updated string, item_location string, "
                 "us_state string, seller string, model_family string")


def _truthy(v):
    return bool(v)


def py_csv_rows(pdf: pd.DataFrame) -> dict:
    out = {}
    money = re.compile(r"\$\s?([\d,]+(?:\.\d+)?)")
    for _, f in pdf.sort_values("file_name").iterrows():
        reader = csv.reader(io.StringIO(f.body, newline=""))
        rows = [r for r in reader if r]
        header = {h.lower(): i for i, h in reversed(list(enumerate(rows[0])))}
        if "title" not in header or "price" not in header:
            continue
        stem = f.file_name[:-4]
        for i, r in enumerate(rows[1:]):
            t = r[header["title"]] if header["title"] < len(r) else ""
            t = t.replace("NEW LISTING", "").strip()
            cell = r[header["price"]] if header["price"] < len(r) else ""
            vals = [float(m.replace(",", "")) for m in money.findall(cell) if re.search(r"\d", m)]
            if not vals or not t:
                continue
            out[f"ebay_archive-{stem}-{i}"] = (t, round(sum(vals) / len(vals) * 0.92 + 1e-9, 2))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_price_csv_rows_match_csv_module(spark, request, folder):
    d = request.getfixturevalue(folder)
    files = spark.read.parquet(f"{d}/price_csv_files.parquet")
    have = {r.listing_id: (r.title, r.price) for r in price_csv_listings(files).collect()}
    want = py_csv_rows(files.toPandas())
    assert set(have) == set(want)
    for k, (t, p) in want.items():
        assert have[k][0] == t and have[k][1] == pytest.approx(p, abs=0.0051), k


def test_a_price_file_is_read_once_for_the_corpus(spark):
    # Made-up exports: three files of two phones each.
    body = "title,price\nApple iPhone 13 128GB,$400\nApple iPhone 12 64GB,$300\n"
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        reads.add(1)
        return text

    files = spark.createDataFrame([(f"ebay_{i}.csv", body) for i in range(3)], "file_name string, body string")
    files = files.withColumn("body", counted.asNondeterministic()("body"))
    corpus = build_training_corpus(None, files, spark.createDataFrame([], RESALE_SCHEMA), {}, sources=["ebay_archive"])
    assert corpus.count() == 6
    assert reads.value == 3


def test_resale_rules(spark):
    # Made-up export rows covering lots, bad prices and dates.
    rows = [(0, "Apple iPhone 13 128GB", "500", "Used", "2026-03-01T10:00:00.000Z"),
            (1, "Lot of 5 iPhone 11", "900", "Used", "2026-03-01"),
            (2, "iPhone 12 bundle", "300", None, "2026-03-01"),
            (3, "iPhone 12", "N/A", None, "2026-03-01"),
            (4, "iPhone 12", "1,099.00", None, "2026-03-01"),
            (5, "  ", "100", None, "2026-03-01"),
            (6, "iPhone 14", " 250.5 ", None, "2026-02-30"),
            (7, "iPhone 14 bundled", "250", None, "2026-01-05 08:30:00")]
    df = spark.createDataFrame(rows, "row_index long, title string, price string, condition string, last_updated string")
    for c in ("item_location", "us_state", "seller", "model_family"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    got = {r.listing_id: r for r in resale_listings(df).collect()}
    assert set(got) == {"ecommerce_us-0", "ecommerce_us-6", "ecommerce_us-7"}
    assert got["ecommerce_us-0"].price == 460.0 and got["ecommerce_us-0"].created_at == 1772359200000
    assert got["ecommerce_us-0"].description == "condition: Used"
    assert got["ecommerce_us-6"].created_at == 1767225600000 and got["ecommerce_us-6"].price == 230.46
    assert got["ecommerce_us-7"].created_at == 1767601800000
