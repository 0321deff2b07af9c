"""Compare every job that has a SQL equivalent against DuckDB, on both realistic and edge-case tables."""

from __future__ import annotations

import importlib
import importlib.util

import pytest

from kerbstone.cli import get_all_jobs
from kerbstone.streaming import results_sql
from tests.comparing import assert_matches_sql

STREAM_SQL = {
    "stream_score_scene_reports": results_sql.REPORT_SCORES,
    "stream_hourly_severity": results_sql.HOURLY_SEVERITY,
    "stream_input_quality": results_sql.INPUT_QUALITY,
    "stream_confusion_matrix": results_sql.CONFUSION_COUNTS,
    "stream_route_requests": results_sql.ROUTE_ANSWERS,
    "stream_road_updates": results_sql.CURRENT_ARCS,
}


def sql_of(name: str) -> str | None:
    module_name = f"{get_all_jobs()[name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), name.upper(), None)
    return STREAM_SQL.get(name)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("name", list(filter(sql_of, get_all_jobs())))
def test_job_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = get_all_jobs()[name](spark, data_dir)
    assert_matches_sql(result_df, sql_of(name), data_dir)
