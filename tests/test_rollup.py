"""The stored minute rollup: equal series, incremental upkeep, any order of storage."""

from datetime import datetime, timedelta

import pytest

from tests.compare import spark_rows
from tests.conftest import sf_dir
from tests.test_cases import ticks
from tickcast.operators import rollup as R
from tickcast.operators import series as S
from tickcast.plans import reports
from tickcast.sources.tables import Tables
from tickcast.streaming.rollup import tick_rollup_minutes_job


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_series_follow_from_the_rollup(spark, data):
    t = Tables(spark, sf_dir(data))
    rollup = tick_rollup_minutes_job(spark, sf_dir(data)).cache()
    pairs = [(R.hourly_series(rollup, t.markets), S.hourly_series(t.coin_ticks, t.markets)),
             (R.minute_series(rollup, t.markets), S.minute_series(t.coin_ticks, t.markets)),
             (R.minute_series_fallback(rollup, t.markets, hours=1),
              S.minute_series_fallback(t.coin_ticks, t.markets, hours=1)),
             (R.chart_prices(rollup), reports.chart_prices(t.coin_ticks))]
    for got, want in pairs:
        rows = sorted(spark_rows(got))
        assert rows and rows == sorted(spark_rows(want))


def test_upkeep_reads_new_ticks_only(spark, tmp_path):
    start = datetime(2030, 7, 1, 23, 58)
    rows = [("A", start + timedelta(seconds=s), s + 1) for s in range(0, 300, 7)]
    rows += [("A", start + timedelta(seconds=30 + 60 * m), 0) for m in range(4)]  # ties
    tables, store = str(tmp_path / "tables"), str(tmp_path / "store")
    late_last = sorted(rows, key=lambda r: (r[2] % 3, r[1]))
    for part in (late_last[:20], late_last[20:21], late_last[21:]):
        ticks(spark, part).coalesce(1).write.mode("append").parquet(f"{tables}/coin_ticks.parquet")
        got = tick_rollup_minutes_job(spark, tables, store)
    want = R.minute_rollup(ticks(spark, rows))
    assert sorted(spark_rows(got)) == sorted(spark_rows(want))
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "store" / "parts").rglob("*.parquet")}
    again = tick_rollup_minutes_job(spark, tables, store)  # nothing new: nothing changes
    assert sorted(spark_rows(again)) == sorted(spark_rows(want))
    assert files == {p: p.stat().st_mtime_ns
                     for p in (tmp_path / "store" / "parts").rglob("*.parquet")}
