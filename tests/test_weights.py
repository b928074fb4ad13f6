"""Weight profile validation and re-scoring."""

from __future__ import annotations

import pytest

from baitscan import config
from baitscan.operators import weights as W
from baitscan.plans.weights import rescore_with_weight_profiles, validate_weight_profiles


def test_validation_lists(spark):
    names = config.FACTOR_NAMES
    rows = [("ok", n, 5) for n in names]
    rows += [("missing", n, 5) for n in names[:4]]
    rows += [("twice", n, 5) for n in names] + [("twice", names[1], 9)]
    rows += [("nulls", n, None if i == 2 else 1) for i, n in enumerate(names)]
    rows += [("case", n.upper() if i == 4 else n, 1) for i, n in enumerate(names)]
    rows += [("neg", n, -50) for n in names] + [("neg", "unknown_factor", 3)]
    got = {r.profile: r for r in W.validate_profiles(spark.createDataFrame(rows, "profile string, factor string, weight int")).collect()}
    assert got["ok"].valid and got["neg"].valid
    assert got["missing"].missing == [names[4]] and not got["missing"].valid
    assert got["twice"].repeated == [names[1]]
    assert got["nulls"].null_weight == [names[2]]
    assert got["case"].missing == [names[4]]
