"""Alerts in any order of arrival, polls with defects and snapshot folders of
other installations.  All quakes are made up."""

from __future__ import annotations

import json
import os
from quakelake.sources import bronze


def test_folders_of_many_feeds_are_read_together(spark, scratch):
    folders = {}
    for feed, name in (("a", "old feed"), ("b", "50%25 é"), ("c", "c+d/level=1"), ("d", "plain")):
        os.makedirs(f"{scratch}/{name}/ingestion_date=2026-06-01")
        with open(f"{scratch}/{name}/ingestion_date=2026-06-01/earthquakes.json", "w") as file:
            file.write(f"{{\n{feed}}}")
        folders[feed] = f"{scratch}/{name}"
    found = bronze._snapshots_of_feeds(spark, folders)
    assert sorted((r.network, str(r.ingestion_date), r.content) for r in found.collect()) == [(f, "2026-06-01", f"{{\n{f}}}") for f in "abcd"]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
