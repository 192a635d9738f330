"""The training run on the smallest tables with few trees: metrics, interval fallback and reloaded artifacts."""

from __future__ import annotations

import json
import os

import pytest
from resaleflow.models import price_models as PM


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_a_version_counts_once_published(spark, tmp_path):
    store = PM.ModelStore(spark, str(tmp_path))
    assert store.current() is None
    for name in ("first", "second", "third"):
        before = store.current()
        version = store.new_version()
        # All of the new version is written, yet the old one stays in use.
        spark.createDataFrame([(name,)], "name string").write.text(os.path.join(version, "meta"))
        assert store.current() == before
        store.publish(version)
        assert store.current() == version
