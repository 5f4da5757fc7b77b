"""Each building step agrees with its DuckDB statement."""

from __future__ import annotations

import pytest

from conftest import assert_same
from encore.plans import steps

NAMES = sorted(n[4:] for n in dir(steps) if n.startswith("run_"))


@pytest.mark.parametrize("name", NAMES)
def test_step_matches_sql(spark, sf0001, name):
    assert_same(getattr(steps, f"run_{name}")(spark, sf0001), sf0001, getattr(steps, f"{name.upper()}_SQL"))
