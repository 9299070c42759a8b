"""Checks that report first and then stop, and periods without changes."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from shopflow.operators.quality import ValidationError
from shopflow.plans import warehouse, warehouse_jobs
from shopflow.sources.sinks import TableStore
from shopflow.sources.tables import source_tables


def test_mart_validation_saves_its_report_and_then_stops(spark, sf0001, tmp_path):
    with pytest.raises(ValidationError, match="email_pattern"):
        warehouse_jobs.validate_mart(spark, sf0001, TableStore(spark, str(tmp_path), "checked_"))
    saved = {row.rule: row.violations for row in TableStore(spark, str(tmp_path), "checked_").read("mart_validation").collect()}
    assert len(saved) == 21 and saved["email_pattern"] > 0


def test_days_without_changes_land_zero_rows(spark, sf0001, tmp_path):
    """Long after the last change no day has any."""
    found = warehouse.landing_backfill(TableStore(spark, str(tmp_path), "quiet_"), source_tables(spark, sf0001),
                                       date(2031, 1, 1), date(2031, 1, 3), days_per_job=2, loaded_at=datetime(2031, 1, 4))
    assert sorted((row.day.day, row.row_count) for row in found.collect()) == [(day, 0) for day in (1, 2, 3) for _ in range(3)]
