"""Cross-fitted scores, the compact models on a caller's table, and the feature sets of the block comparison."""

import numpy as np
import pytest

from anchorwin.plans import ablation
from anchorwin.plans import presets as P
from anchorwin.plans.frame import build_model_frame
from anchorwin.plans.store import RunStore


def test_feature_sets_hold_one_block_each(spark, sf0001):
    sets = ablation.feature_sets(build_model_frame(RunStore(spark, sf0001), "binary").blocks)
    assert {name: len(columns) for name, columns in sets.items()} == {
        "admission": 13, "vitals": 49, "labs": 195, "inputs": 93, "outputs": 43, "prescriptions": 63, "procedures": 77, "notes": 28, "all": 470}
    assert all(set(sets["admission"]) < set(columns) for name, columns in sets.items() if name != "admission")
