"""Each job with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import os

import pytest

from aurum.plans import queries
from aurum.plans.reference_sql import REFERENCE_SQL
from compare import diff, duck, duck_rows, spark_rows
from conftest import data_dir

FOLDERS = ["odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    df = getattr(queries, name)(spark, root)
    cols = df.columns
    got = spark_rows(df, cols)
    want = duck_rows(duck(root), REFERENCE_SQL[name], cols)
    assert got == want, diff(got, want)
