"""Each job with a reference SQL statement equals it on the sf0.01 tables (DuckDB over the same Parquet)."""

import math

import duckdb
import numpy as np
import pandas as pd
import pytest

from shotwise.plans import cleaning, columns, explore, ingest, limits, profile, series, streams

CASES = [
    (limits.threshold_sweep, limits.THRESHOLD_SWEEP_SQL),
    (cleaning.replace_with_median, cleaning.REPLACE_WITH_MEDIAN_SQL),
    (profile.class_balance, profile.CLASS_BALANCE_SQL),
    (profile.time_range, profile.TIME_RANGE_SQL),
    (profile.columns_agree, profile.COLUMNS_AGREE_SQL),
    (explore.histogram, explore.HISTOGRAM_SQL),
    (explore.density_curve, explore.DENSITY_CURVE_SQL),
    (explore.category_counts, explore.CATEGORY_COUNTS_SQL),
    (explore.box_stats, explore.BOX_STATS_SQL),
    (explore.period_means, explore.PERIOD_MEANS_SQL),
    (explore.fail_rate_by, explore.FAIL_RATE_BY_SQL),
    (explore.fail_rate_grid, explore.FAIL_RATE_GRID_SQL),
    (explore.crosstab, explore.CROSSTAB_SQL),
    (explore.corr_by_group, explore.CORR_BY_GROUP_SQL),
    (columns.filter_period, columns.FILTER_PERIOD_SQL),
    (columns.filter_group_windows, columns.FILTER_GROUP_WINDOWS_SQL),
    (columns.rows_with_nulls, columns.ROWS_WITH_NULLS_SQL),
    (columns.complete_cases, columns.COMPLETE_CASES_SQL),
    (series.shot_trace, series.SHOT_TRACE_SQL),
    (series.resample_mean, series.RESAMPLE_MEAN_SQL),
    (series.gap_segments, series.GAP_SEGMENTS_SQL),
    (series.warmup_fail_rate, series.WARMUP_FAIL_RATE_SQL),
    (ingest.quarantine_bad_shots, ingest.QUARANTINE_BAD_SHOTS_SQL),
    (streams.stream_hourly_quality, streams.HOURLY_QUALITY_SQL),
]
TABLES = ["casting_shots", "molds", "forest_nodes", "shot_rejects", "feature_rules", "feature_labels"]


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating)):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "isoformat"):
        s = v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
        return s[:-9] if s.endswith(" 00:00:00") else s
    return v


def _rows(pdf):
    rows = [tuple(_cell(v) for v in r) for r in pdf.astype(object).itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def con(sf001):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return c


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, con, sf001, fn, sql):
    got = fn(spark, sf001).toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    assert _rows(got) == _rows(want)
