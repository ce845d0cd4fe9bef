"""Erasing listeners, with stops in between."""

from __future__ import annotations

import pytest

from playmart.operators.warehouse import Warehouse
from playmart.plans import etl
from playmart.sources import tables as src


@pytest.fixture()
def loaded(spark, sf_tiny, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "old"))
    wh.replace("staging_events", src.staging_events(spark, sf_tiny))
    wh.replace("staging_songs", src.staging_songs(spark, sf_tiny))
    etl.build_star(wh)
    return wh


def test_only_own_files_are_deleted(spark, loaded, tmp_path):
    opened = Warehouse(spark, loaded.root)
    opened.delete_written()
    assert loaded.count("users") > 0
    folder = tmp_path / "old" / "users"
    assert any(folder.iterdir())
    loaded.delete_written()
    assert not any(folder.iterdir())
