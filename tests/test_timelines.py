"""Hourly vitals, ventilation episodes and event checks on small made-up rows."""

from datetime import datetime, timedelta

from anchorwin.plans.quarantine import EVENT_TABLES, check_events, quarantined_rows, run_event_quarantine
from anchorwin.plans.timelines import ventilation_episodes, vital_hourly_series
from anchorwin.sources.tables import read_table

T0 = datetime(2150, 1, 1, 8, 0)
STAYS = "subject_id long, hadm_id long, stay_id long, intime timestamp_ntz, outtime timestamp_ntz"


def at(minutes):
    return T0 + timedelta(minutes=minutes)


def test_hourly_vitals_carry_values_forward_only(spark):
    stays = spark.createDataFrame([(1, 1, 1, T0, at(180)), (1, 1, 2, T0, None)], STAYS)
    items = spark.createDataFrame([(7, "Heart Rate"), (8, "Temperature Fahrenheit")], "itemid long, label string")
    events = [(1, 1, 1, at(60), 7, 80.0), (1, 1, 1, at(119), 7, 90.0), (1, 1, 1, at(119), 7, 90.0),
              (1, 1, 1, at(125), 7, 999.0), (1, 1, 1, at(180), 8, 212.0), (1, 1, 1, at(180), 8, 98.6), (1, 1, 1, at(181), 7, 70.0)]
    chart = spark.createDataFrame(events, "subject_id long, hadm_id long, stay_id long, charttime timestamp_ntz, itemid long, valuenum double")
    rows = vital_hourly_series(chart, items, stays).orderBy("stay_id", "hour").collect()
    rate = 260.0 / 3
    assert [(r.stay_id, r.hour, r.heart_rate, r.readings) for r in rows] == [(1, 0, None, 0), (1, 1, rate, 3), (1, 2, rate, 0), (1, 3, rate, 1)]
    assert [r.temperature and round(r.temperature, 6) for r in rows] == [None, None, None, 37.0]


def test_ventilation_orders_that_touch_or_chain_are_one_episode(spark):
    stays = spark.createDataFrame([(1, 1, 1, T0, None)], STAYS)
    orders = [(1, "Ventilation", at(-60), at(600)), (1, "Ventilation", at(0), at(30)), (1, "VENTILATION", at(600), at(660)),
              (1, "Ventilation", at(600), at(660)), (1, "Ventilation", at(661), None), (1, "Ventilation", at(1380), at(1500)),
              (1, "Ventilation", at(2000), at(1900)), (1, "Imaging", at(0), at(9000)), (9, "Ventilation", at(0), at(1))]
    table = spark.createDataFrame(orders, "stay_id long, ordercategoryname string, starttime timestamp_ntz, endtime timestamp_ntz")
    rows = ventilation_episodes(table, stays).orderBy("episode").collect()
    assert [tuple(r)[1:] for r in rows] == [(1, at(-60), at(660), 12.0, 11.0, 4), (2, at(661), at(661), 0.0, 0.0, 1),
                                            (3, at(1380), at(1500), 2.0, 1.0, 1), (4, at(2000), at(2000), 0.0, 0.0, 1)]


def test_checks_name_every_fault_and_keep_all_rows(spark):
    stays = spark.createDataFrame([(1, 10, 100, T0, None)], STAYS)
    items = spark.createDataFrame([(7,)], "itemid long")
    good, stranger = (1, 10, 100, 7, at(0), at(5)), (2, 10, 100, 7, at(0), None)
    rows = [good, good, good, stranger, (1, None, 100, 8, at(5), at(0)), (1, 10, 999, 7, at(0), at(0))]
    events = spark.createDataFrame(rows, "subject_id long, hadm_id long, stay_id long, itemid long, starttime timestamp_ntz, endtime timestamp_ntz")
    checked = check_events(events, stays, EVENT_TABLES["inputevents"], items)
    assert sorted((r.failed, r.copies) for r in checked.collect()) == [([], 3), (["item", "interval"], 1), (["owner"], 1), (["parent"], 1)]
    assert sorted(r.failed for r in quarantined_rows(checked).collect()) == [["item", "interval"], ["owner"], ["parent"], ["repeat"], ["repeat"]]


def test_accepted_and_quarantined_rows_are_the_whole_table(spark, odd):
    from anchorwin.plans.store import RunStore

    counts = {(r.table_name, r.check): r.rows for r in run_event_quarantine(spark, odd).collect()}
    for name in EVENT_TABLES:
        stored = spark.read.parquet(RunStore(spark, odd).path(f"event_quarantine/{name}/quarantined"))
        assert counts[name, "accepted"] + stored.count() == read_table(spark, odd, name).count()
