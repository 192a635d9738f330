"""Listing jobs against their reference SQL on DuckDB, on regular and odd tables."""

from __future__ import annotations

import pytest

from resaleflow import reference_sql
from resaleflow.jobs import listings
from tests.frames import assert_same, duck

KEYS = {
    "validate_listings": ["row_seq"],
    "quarantine_invalid_listings": ["row_seq"],
    "validation_audit": ["source", "snapshot_date"],
    "dedup_keep_first": ["source", "listing_id"],
    "dedup_keep_last": ["source", "listing_id"],
    "read_latest_snapshots": ["row_seq"],
    "merge_sources_weighted": ["source", "listing_id"],
    "capture_coverage": ["query_model", "query_city"],
    "price_history_by_listing": ["listing_id"],
    "listings_by_city": ["city"],
    "risk_phrase_flags": ["row_seq"],
    "seller_activity": ["row_seq"],
    "price_drops": ["listing_id", "date"],
    "conform_listings": ["row_seq"],
    "write_snapshot_rerun": ["row_seq"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    actual = getattr(listings, name)(spark, data_dir).toPandas()
    expected = duck(data_dir, reference_sql.ALL[name])
    assert_same(actual, expected, KEYS[name])
