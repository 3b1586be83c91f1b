"""Storage layouts and ingest of landed files."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F


def _files_covering(path: str, col: str, value) -> int:
    n = 0
    for f in glob.glob(os.path.join(path, "*.parquet")):
        meta = pq.ParquetFile(f).metadata
        idx = meta.schema.to_arrow_schema().get_field_index(col)
        for g in range(meta.num_row_groups):
            st = meta.row_group(g).column(idx).statistics
            if st is None or not st.has_min_max or st.min <= value <= st.max:
                n += 1
                break
    return n


def test_zordered_copy_keeps_rows_and_skips_files(spark, medium):
    from aurum.sources.layout import write_zordered
    from aurum.sources.tables import read_table

    gold = read_table(spark, medium, "golden_assets")
    out = tempfile.mkdtemp(prefix="aurum-z-")
    clustered, shuffled = f"{out}/clustered", f"{out}/shuffled"
    cols = ["asset_type", "country_of_issue", "isin"]
    write_zordered(gold, clustered, cols, n_files=16)
    gold.repartition(16).write.parquet(shuffled)
    def comparable(df):
        return df.select(*[F.to_json(c).alias(c) if c == "attributes" else F.col(c) for c in gold.columns])

    back = comparable(spark.read.parquet(clustered))
    assert back.exceptAll(comparable(gold)).count() == 0
    assert comparable(gold).exceptAll(back).count() == 0
    some_isin = gold.where("isin is not null").first().isin
    assert _files_covering(clustered, "isin", some_isin) < _files_covering(shuffled, "isin", some_isin)
    assert _files_covering(clustered, "asset_type", "FUND") < _files_covering(shuffled, "asset_type", "FUND")


def test_date_partitioned_silver_round_trips_and_prunes(spark, small):
    from aurum.operators.standardize import standardize
    from aurum.plans.queries import NOW
    from aurum.sources.layout import with_load_date_parts, write_date_partitioned
    from aurum.sources.tables import read_table

    silver = standardize(read_table(spark, small, "feed_records"), NOW)
    path = tempfile.mkdtemp(prefix="aurum-silver-") + "/silver"
    write_date_partitioned(silver, path)
    back = spark.read.parquet(path)
    want = with_load_date_parts(silver)
    assert back.select(*want.columns).exceptAll(want).count() == 0
    assert want.exceptAll(back.select(*want.columns)).count() == 0
    plan = back.where("year = 2026 and month = 10")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def _landing(root: str, files: dict[str, str]) -> None:
    for rel, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "w", newline="") as fh:
            fh.write(text)


def test_serving_copy_and_view(spark, small):
    from aurum.sources.serving import create_golden_table, refresh_serving
    from aurum.sources.tables import read_table

    out = tempfile.mkdtemp(prefix="aurum-serve-")
    create_golden_table(spark, "gold_serving_test", f"{out}/table")
    assert spark.table("gold_serving_test").columns[0] == "asset_id"
    gold = read_table(spark, small, "golden_assets")
    first = refresh_serving(spark, gold, f"{out}/copies", "gold_view_test")
    second = refresh_serving(spark, gold, f"{out}/copies", "gold_view_test")
    assert first != second
    assert spark.sql("select count(*) from gold_view_test").first()[0] == gold.count()
    assert spark.table("gold_view_test").columns == gold.columns
