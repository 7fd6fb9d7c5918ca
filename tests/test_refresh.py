"""Marts refreshed from new rows only, against a full rebuild."""

from __future__ import annotations

import os

import pytest

from feedforge.plans import quality, refresh
from feedforge.sources.store import read_published
from tests.bags import bag


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refreshed_marts_equal_a_rebuild(spark, data_dir, scratch_dir, scale):
    root = os.path.join(data_dir, scale)
    refresh.refresh_marts(spark, root, scratch_dir, until=refresh.DEFAULT_CUTOFF)
    earlier = {name: read_published(spark, f"{scratch_dir}/{name}").count() for name in quality.MART_KEYS}
    changes = {r["table_name"]: r for r in refresh.incremental_refresh(spark, root, out_dir=scratch_dir).collect()}
    for name, rebuilt in quality.mart_frames(spark, root).items():
        assert bag(read_published(spark, f"{scratch_dir}/{name}").select(*rebuilt.columns)) == bag(rebuilt), name
        r = changes[name]
        assert r["row_count"] - r["inserted_rows"] + r["deleted_rows"] == earlier[name]
    assert any(r["inserted_rows"] for r in changes.values())
    again = refresh.incremental_refresh(spark, root, out_dir=scratch_dir).collect()
    assert {r["inserted_rows"] + r["updated_rows"] + r["deleted_rows"] for r in again} == {0}
