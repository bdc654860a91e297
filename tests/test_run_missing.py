"""Experiments whose outputs are missing, run for the jobs that report on them."""

import threading

from anchorwin.plans import modelling
from anchorwin.plans.store import RunStore


def test_few_stays_let_experiments_run_side_by_side(spark, sf0001, tmp_path, monkeypatch):
    meet, met = threading.Barrier(2, timeout=60), []
    monkeypatch.setattr(modelling, "note_terms", lambda st: None, raising=False)
    monkeypatch.setattr(modelling, "block_tables", lambda st: None)
    monkeypatch.setattr(modelling, "EXPERIMENTS", dict.fromkeys(modelling.TASKS.values(), lambda spark, root: met.append(meet.wait())))
    modelling.run_missing(RunStore(spark, sf0001, str(tmp_path)), [*modelling.TASKS.values()])
    assert len(met) == 2  # each waits for the other


def test_notes_and_feature_blocks_are_stored_side_by_side(spark, sf0001, tmp_path, monkeypatch):
    meet, met = threading.Barrier(2, timeout=20), []
    for shared in ("note_terms", "block_tables"):
        monkeypatch.setattr(modelling, shared, lambda st: met.append(meet.wait()))
    monkeypatch.setattr(modelling, "EXPERIMENTS", dict.fromkeys(modelling.TASKS.values(), lambda spark, root: None))
    modelling.run_missing(RunStore(spark, sf0001, str(tmp_path)), [*modelling.TASKS.values()])
    assert len(met) == 2  # each waits for the other
