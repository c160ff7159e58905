"""Tests for trailing ranges: duplicates, dense readings, gaps, and row counts after the first shuffle."""

import math
from datetime import datetime, timedelta

import pytest

from fitloom.operators import time_windows

PEAK_TIME = datetime(2025, 3, 10, 9)


def make_reading(reading_id, region_id, hours_before, usflux):
    observed_at = (
        None if hours_before is None else PEAK_TIME - timedelta(hours=hours_before)
    )
    return {
        "reading_id": reading_id,
        "region_id": region_id,
        "observed_at": observed_at,
        "usflux": usflux,
    }


def make_flare(flare_id, region_id, hours_later=0):
    return {
        "flare_id": flare_id,
        "region_id": region_id,
        "peak_time": PEAK_TIME + timedelta(hours=hours_later),
    }


def collect_usflux_ranges(spark, data_dir):
    ranges = time_windows.trailing_range(spark, data_dir).filter("measure = 'usflux'")
    return sorted(ranges.drop("measure").collect())


def test_readings_are_preaggregated_to_min_max_before_shuffle(
    spark, make_tables, monkeypatch
):
    readings = [make_reading(i, 1, i / 10, i) for i in range(570)]
    data_dir = make_tables(
        region_readings=readings * 2,
        flare_events=[make_flare(1, 1), make_flare(2, 1, 3)],
    )
    fact_counts = []
    original_trailing_totals = time_windows.trailing_totals

    def spy_trailing_totals(peaks, facts, *args):
        fact_counts.append(facts.count())
        return original_trailing_totals(peaks, facts, *args)

    monkeypatch.setattr(time_windows, "trailing_totals", spy_trailing_totals)
    assert collect_usflux_ranges(spark, data_dir) == [(1, 241, 240), (2, 241, 240)]
    # Four window boundaries and two day boundaries split the readings into seven segments.
    assert fact_counts == [7]
