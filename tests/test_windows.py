"""The three first-day window rules at their boundaries, on made-up rows."""

from datetime import datetime, timedelta

from anchorwin.operators.windows import join_interval_overlap, join_note_window, join_point_window

T0 = datetime(2150, 1, 1, 8, 0)


def stays(spark):
    # made-up stay: 10 hours long, so the 24-hour window reaches past outtime
    return spark.createDataFrame([(1, T0, T0 + timedelta(hours=10))], "stay_id long, intime timestamp_ntz, outtime timestamp_ntz")


def at(hours):
    return T0 + timedelta(hours=hours)


def test_point_events_stop_at_outtime_and_exclude_hour_24(spark):
    ev = spark.createDataFrame([(1, at(h), i) for i, h in enumerate([-0.01, 0, 9.99, 10, 10.01, 23.99, 24])],
                               "stay_id long, charttime timestamp_ntz, i int")
    kept = {r["i"] for r in join_point_window(ev, stays(spark), ["stay_id"], "charttime").collect()}
    assert kept == {1, 2, 3}


def test_notes_have_no_outtime_cap(spark):
    ev = spark.createDataFrame([(1, at(h), i) for i, h in enumerate([-0.01, 0, 10.01, 23.99, 24])],
                               "stay_id long, charttime timestamp_ntz, i int")
    kept = {r["i"] for r in join_note_window(ev, stays(spark)).collect()}
    assert kept == {1, 2, 3}


def test_intervals_need_only_overlap_and_fall_back_to_start(spark):
    rows = [(1, at(-5), at(-1), 0),      # ends before intime
            (1, at(-5), at(0), 1),       # ends exactly at intime
            (1, at(-5), at(30), 2),      # spans the whole window
            (1, at(23.99), None, 3),     # no end, starts inside
            (1, at(24), at(30), 4),      # starts at the window end
            (1, at(-2), None, 5)]        # no end, starts before intime
    ev = spark.createDataFrame(rows, "stay_id long, starttime timestamp_ntz, endtime timestamp_ntz, i int")
    kept = {r["i"] for r in join_interval_overlap(ev, stays(spark), ["stay_id"], "starttime", "endtime").collect()}
    assert kept == {1, 2, 3}
