"""First-day feature blocks of a few made-up events, against values worked out by hand."""

from datetime import datetime, timedelta

import pytest

from anchorwin.plans import cohort, feature_jobs
from anchorwin.plans.features import vital_item_map
from anchorwin.sources.schemas import RAW_SCHEMAS

START = datetime(2150, 1, 1, 8, 0)


def at(hours):
    return START + timedelta(hours=hours)


# Two stays of two days; all values are made up.
TABLES = {
    "icu_patients": [{"subject_id": 1, "gender": "F", "anchor_age": 60}, {"subject_id": 2, "gender": "M", "anchor_age": 70}],
    "admissions": [{"hadm_id": i * 10, "subject_id": i, "admittime": at(-5), "dischtime": at(60), "admission_type": "URGENT", "race": "OTHER"} for i in (1, 2)],
    "icu_stays": [{"stay_id": i * 100, "subject_id": i, "hadm_id": i * 10, "intime": START, "outtime": at(48), "los": 2.0,
                   "first_careunit": "A", "last_careunit": "A", "admission_type": "URGENT"} for i in (1, 2)],
    "d_items": [{"itemid": 1, "label": "Heart Rate"}, {"itemid": 2, "label": "Temperature Fahrenheit"}, {"itemid": 3, "label": "Weight"}],
    "d_labitems": [{"itemid": 1, "label": "Lactate", "fluid": "Blood", "category": "Blood Gas"}],
    "chartevents": [{"stay_id": s * 100, "subject_id": s, "hadm_id": s * 10, "itemid": i, "charttime": at(h), "valuenum": v}
                    for s, i, h, v in [(1, 1, 0, 80.0), (1, 1, 1, 100.0), (1, 1, 1, 100.0), (1, 1, 24, 10.0), (1, 2, 2, 98.6), (1, 3, 2, 7.0),
                                       (2, 1, 3, 999.0), (2, 1, 4, None)]],
    "labevents": [{"labevent_id": 1, "subject_id": 1, "hadm_id": 10, "itemid": 1, "charttime": at(1), "value": "2", "valuenum": 2.0}],
    "inputevents": [{"stay_id": 100, "subject_id": 1, "hadm_id": 10, "itemid": i, "starttime": at(a), "endtime": at(b), "amount": v, "amountuom": u,
                     "ordercategoryname": c, "ordercategorydescription": "Bolus", "patientweight": w, "orderid": i, "statusdescription": "x"}
                    for i, a, b, v, u, c, w in [(1, -2, 0, 50.0, "ml", "01-Drips", 0.0), (2, 23, 30, 7.0, "ML", "01-Drips", 80.0),
                                                (2, 5, 6, 9.0, "mg", "other", 60.0), (3, 24, 25, 1.0, "ml", "01-Drips", 70.0), (4, -3, -1, 1.0, "ml", "x", 1.0)]],
    "outputevents": [{"stay_id": 100, "subject_id": 1, "hadm_id": 10, "itemid": i, "charttime": at(h), "storetime": at(h), "value": v, "valueuom": u}
                     for i, h, v, u in [(226559, 1, 100.0, "ml"), (226559, 2, 300.0, "mL"), (5, 3, 9.0, None), (5, 24, 9.0, "ml")]],
    "prescriptions": [{"hadm_id": 10, "subject_id": 1, "pharmacy_id": i, "starttime": at(a), "stoptime": b and at(b), "drug_type": "MAIN", "drug": d,
                       "route": r, "doses_per_24_hrs": n}
                      for i, a, b, d, r, n in [(1, -9, 1, "NORepinephrine", "iv", 2.0), (2, 1, None, "Heparin Sodium", "PO/NG", 0.0),
                                               (3, 25, 26, "Insulin", "SC", 4.0), (4, -9, -1, "Propofol", "IV", 4.0)]],
    "procedureevents": [{"stay_id": 100, "subject_id": 1, "hadm_id": 10, "itemid": i, "starttime": at(a), "endtime": at(b), "storetime": at(b), "value": v,
                         "ordercategoryname": c, "orderid": i, "statusdescription": "x"}
                        for i, a, b, v, c in [(225792, -1, 3, 240.0, "Ventilation"), (225792, 5, 6, 60.0, "Ventilation"), (1, 24, 25, 1.0, "Imaging")]],
    "icu_radiology_notes": [{"note_id": "1-RR-1", "subject_id": 1, "hadm_id": 10, "stay_id": 100, "note_type": "RR", "charttime": at(1), "text": "Edema."}],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("icu"))
    for name, rows in TABLES.items():
        schema = RAW_SCHEMAS[name]
        spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def only(df, stay=100):
    return df.where(f"stay_id = {stay}").first().asDict()


def holds(row, **expected):
    assert {k: row[k] for k in expected} == {k: pytest.approx(v) if isinstance(v, float) else v for k, v in expected.items()}


def test_vitals(spark, root):
    raw = feature_jobs.run_vital_features(spark, root)
    holds(only(raw), heart_rate_min=80.0, heart_rate_max=100.0, heart_rate_mean=280 / 3, temperature_min=37.0, sbp_min=None)
    holds(only(raw, 200), heart_rate_min=999.0, heart_rate_mean=999.0)
    clean = feature_jobs.run_vital_features_clean(spark, root)
    holds(only(clean), heart_rate_max=100.0, temperature_mean=37.0)
    holds(only(clean, 200), heart_rate_min=None, heart_rate_mean=None, heart_rate_max=None)
    filled = feature_jobs.run_vital_features_median_filled(spark, root)
    holds(only(filled, 200), heart_rate_min=80.0, heart_rate_max=100.0, sbp_min=None)


def test_vital_audits(spark, root):
    assert {r["violations"] for r in feature_jobs.run_vital_consistency_audit(spark, root).collect()} == {0}
    missing = feature_jobs.run_vital_missingness(spark, root)
    flags = {s: {v for k, v in only(missing, s).items() if k.startswith("heart_rate") and "missing" in k} for s in (100, 200)}
    assert flags == {100: {0}, 200: {1}}


def test_inputs(spark, root):
    holds(only(feature_jobs.run_input_features(spark, root)), input_event_count_24h=3, input_unique_item_count_24h=2, input_unique_category_count_24h=2,
          input_total_ml_24h=57.0, input_avg_patientweight_24h=70.0, input_bolus_count_24h=3, input_drips_count_24h=2, input_any_drip_24h=1, input_any_crystalloid_24h=0)


def test_outputs(spark, root):
    holds(only(feature_jobs.run_output_features(spark, root)), output_event_count_24h=3, output_unique_item_count_24h=2, output_total_ml_24h=400.0,
          output_mean_ml_24h=200.0, output_max_ml_24h=300.0, output_item_226559_ml_24h=400.0, output_item_226559_count_24h=2, output_item_226560_count_24h=0)


def test_prescriptions(spark, root):
    holds(only(feature_jobs.run_prescription_features(spark, root)), rx_order_count_24h=2, rx_unique_drug_count_24h=2, rx_mean_doses_per_24h=2.0, rx_route_iv_count_24h=1,
          rx_route_pong_count_24h=1, rx_any_norepinephrine_24h=1, rx_any_epinephrine_24h=1, rx_any_heparin_24h=1, rx_any_propofol_24h=0, rx_any_vasopressor_24h=1)


def test_procedures(spark, root):
    holds(only(feature_jobs.run_procedure_features(spark, root)), proc_event_count_24h=2, proc_unique_item_count_24h=1, proc_ventilation_count_24h=2,
          proc_any_ventilation_24h=1, proc_any_imaging_24h=0, proc_item_225792_count_24h=2, proc_item_225792_mean_value_24h=150.0, proc_item_224275_mean_value_24h=None)


def test_vital_items_are_known_by_their_whole_label(spark):
    labels = ["Heart Rate", "heart rate", "Heart Rate Alarm - High", "Arterial Blood Pressure systolic", "Respiratory Rate", "Temperature Fahrenheit",
              "temperature fahrenheit", "SpO2", " SpO2", None]
    found = vital_item_map(spark.createDataFrame(list(enumerate(labels)), "itemid long, label string")).collect()
    assert sorted((r.itemid, r.vital, r.is_fahrenheit) for r in found) == [
        (0, "heart_rate", 0), (1, "heart_rate", 0), (3, "sbp", 0), (4, "resp_rate", 0), (5, "temperature", 1), (6, "temperature", 0), (7, "spo2", 0)]


def test_every_block_has_one_row_per_stay(spark, root):
    audit = feature_jobs.run_feature_grain_audit(spark, root).collect()
    assert len(audit) == 7 and {r["duplicate_keys"] for r in audit} == {0}


def test_class_profile_takes_medians_over_the_blocks(spark, root):
    profile = {r["feature"]: r for r in cohort.run_class_profile(spark, root).collect()}  # both stays are in one class
    assert len(profile) == 10 and {r["class"] for r in profile.values()} == {"medium"}  # two days is not short here
