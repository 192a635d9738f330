"""URL resolution against a plain-Python reading of the matching rules."""

from __future__ import annotations

import re

import pytest

from resaleflow.jobs import listings

CITY_ORDER = ["madrid", "barcelona", "valencia", "sevilla", "bilbao", "malaga"]


def py_slug(u):
    if u is None:
        return None
    t = u.strip()
    i = t.find("/item/")
    if i < 0:
        return None
    m = re.match(r"[^/?#]*", t[i + 6:])
    return m.group(0) or None


def py_keywords(slug):
    if slug is None:
        return None
    words = [w for w in re.sub(r"-\d{6,}$", "", slug).split("-") if w]
    return " ".join(words[:5]) or "iPhone"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_resolution_matches_plain_python(spark, request, folder):
    d = request.getfixturevalue(folder)
    snaps = spark.read.parquet(f"{d}/listing_snapshots.parquet").filter("source = 'wallapop'").toPandas()
    urls = spark.read.parquet(f"{d}/lookup_urls.parquet").toPandas()
    best = {}
    for _, r in snaps.iterrows():
        s = py_slug(r.url)
        if s is None:
            continue
        city = CITY_ORDER.index(r.query_city) if r.query_city in CITY_ORDER else len(CITY_ORDER)
        key = (city, -r.snapshot_date.toordinal(), r.row_seq)
        if s not in best or key < best[s][0]:
            best[s] = (key, r)
    want = {}
    for _, u in urls.iterrows():
        s = py_slug(u.url)
        if s is None:
            want[u.url_id] = (s, py_keywords(s), "bad_url", None)
        elif s not in best:
            want[u.url_id] = (s, py_keywords(s), "not_found", None)
        else:
            w = best[s][1]
            want[u.url_id] = (s, py_keywords(s), "found", w.row_seq)
    # Which titles are accessories is tested with the accessory filter.
    found = {"accessory": "found", "matched": "found"}
    got = {r.url_id: (r.slug, r.keywords, found.get(r.status, r.status), r.row_seq) for r in listings.resolve_listing_urls(spark, d).collect()}
    assert got == want
