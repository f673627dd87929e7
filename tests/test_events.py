"""Ordered event jobs against SQL, plus the small worked examples of each pattern."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, tables_dir
from tessera.functions.text import double_text
from tessera.plans import events as P

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "job,sql",
    [
        (P.user_daily_retention, P.USER_DAILY_RETENTION_SQL),
        (P.running_sum, P.RUNNING_SUM_SQL),
        (P.running_average, P.RUNNING_AVERAGE_SQL),
        (P.running_concat, P.RUNNING_CONCAT_SQL),
        (P.count_window_avg, P.COUNT_WINDOW_AVG_SQL),
        (P.buffered_pairs, P.BUFFERED_PAIRS_SQL),
        (P.login_bursts, P.LOGIN_BURSTS_SQL),
        (P.ip_change_flags, P.IP_CHANGE_FLAGS_SQL),
        (P.ip_change_within_window, P.IP_CHANGE_WITHIN_WINDOW_SQL),
        (P.sliding_window_counts, P.SLIDING_WINDOW_COUNTS_SQL),
        (P.watermarked_window_counts, P.WATERMARKED_WINDOW_COUNTS_SQL),
        (P.allowed_lateness_windows, P.ALLOWED_LATENESS_WINDOWS_SQL),
        (P.late_event_main_output, P.LATE_EVENT_MAIN_OUTPUT_SQL),
        (P.late_event_side_output, P.LATE_EVENT_SIDE_OUTPUT_SQL),
        (P.tumbling_window_sums, P.TUMBLING_WINDOW_SUMS_SQL),
        (P.count_window_max, P.COUNT_WINDOW_MAX_SQL),
        (P.temperature_breaches, P.TEMPERATURE_BREACHES_SQL),
    ],
)
def test_matches_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    assert_same_rows(job(spark, d), duck(d), sql)


def _seq(spark, rows):
    return spark.createDataFrame(rows, "k long, t long, v double")


def order():
    return [F.col("t")]


def test_double_text(spark):
    vals = [20.0, 13.97, 0.1, 1e-05, 12345678.5, 1e21, -3.25]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(double_text("v")).collect()]
    assert got == ["20.0", "13.97", "0.1", "0.00001", "12345678.5", "1000000000000000000000.0", "-3.25"]
