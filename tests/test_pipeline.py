"""Versioned stores: atomic writes and upkeep; KPI rows cover every activity."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from pacewise.operators.kpis import period_kpis
from pacewise.plans.reports import enrich_activities
from tests.conftest import data_dir


@pytest.mark.parametrize("grain", ["week", "month"])
def test_kpi_rows_cover_every_clean_activity(spark, grain):
    clean = enrich_activities(spark, data_dir())
    rows = period_kpis(clean, grain)
    total = rows.agg(F.sum("activity_count")).first()[0]
    assert total == clean.filter(F.col("start_time").isNotNull()).count()
