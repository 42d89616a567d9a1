"""Tests for the size of per-task histograms when computing fleet quartiles."""

from crankwatch.analysis.profiling import inspect_readings
from crankwatch.operators import quantiles
from crankwatch.session import materialize
from crankwatch.sources.tables import read_readings
from tests.compare import count_shuffled_rows
from tests.fleet import reading, write_tables


def test_engine_histogram_bins_are_not_duplicated_across_tasks(
    spark, tmp_path, monkeypatch
):
    rows = [
        reading(i, engine_id=f"E{i // 60}", rpm=float(i % 60 // 3)) for i in range(1200)
    ]
    readings = read_readings(
        spark, write_tables(tmp_path, {"engine_readings": rows}, parts=3)
    )
    histograms = []
    monkeypatch.setattr(
        quantiles, "materialize", lambda df: histograms.append(df) or materialize(df)
    )

    rpm_stats_df = inspect_readings(readings, ["ts"]).sensors.filter("sensor = 'rpm'")
    assert (
        rpm_stats_df.select("p25", "p50", "p75").collect() == [(4.75, 9.5, 14.25)] * 20
    )
    assert count_shuffled_rows(histograms[0])[0] == histograms[0].count()
