"""Match groups, approximate pairs, the learned classifier and the merge laws."""

from __future__ import annotations

import dataclasses
import random

import pytest
from pyspark.sql import functions as F

from aurum.operators.cdc import apply_changes
from aurum.operators.clusters import component_labels
from aurum.streaming.jobs import current_state, stream_apply_cdc


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


@pytest.mark.parametrize("few_edges", [0, 10_000])
def test_components_equal_union_find(spark, few_edges):
    rng = random.Random(11)
    # A long chain (many rounds), a star, repeats, reversed edges and self-loops.
    edges = [(i, i + 1) for i in range(100, 160)]
    edges += [(500, j) for j in range(501, 540)]
    edges += [(rng.randint(1000, 1200), rng.randint(1000, 1200)) for _ in range(150)]
    edges += [(b, a) for a, b in edges[:20]] + [(7, 7)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: r.root for r in component_labels(df, few_edges=few_edges).collect()}
    want = {k: v for k, v in _union_find(edges).items() if k != 7}
    assert got == want


def test_match_groups_cover_every_current_record(spark, small):
    from aurum.plans import queries

    groups = queries.match_groups_components(spark, small)
    current = queries._current(spark, small)
    assert groups.count() == current.count() == groups.select("record_id").distinct().count()
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n"), F.max("group_size").alias("s"))
    assert sizes.where("n != s").count() == 0
    assert groups.where("group_id > record_id").count() == 0


def test_learned_classifier_beats_threshold(spark, medium):
    from aurum.operators.learning import fit_pair_classifier
    from aurum.operators.standardize import standardize
    from aurum.plans import queries

    clf, scored = fit_pair_classifier(
        queries._t(spark, medium, "review_labels"), standardize(queries._feed(spark, medium), queries.NOW)
    )
    assert clf.held_out_auc >= 0.90
    assert clf.held_out_auc >= clf.baseline_auc - 0.01
    probs = [r.match_probability for r in scored.select("match_probability").collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_run_refresh_writes_every_output(spark, small):
    import tempfile

    from aurum.plans import queries
    from aurum.plans.golden import RefreshPaths, run_refresh

    out = tempfile.mkdtemp(prefix="aurum-refresh-")
    paths = RefreshPaths(
        feed=f"{small}/feed_records.parquet", reference=small,
        gold_in=f"{small}/golden_assets.parquet", gold_out=f"{out}/gold",
        silver=f"{out}/silver", matches=f"{out}/matches", audit=f"{out}/audit",
        conflicts=f"{out}/conflicts",
    )
    res = run_refresh(spark, paths, queries.NOW)
    gold = spark.read.parquet(paths.gold_out)
    assert gold.count() == res.gold.count()
    audit = spark.read.parquet(paths.audit)
    moved = gold.where("record_version > 1 or record_create_ts = record_update_ts").count()
    assert 0 < audit.count() <= gold.count() and moved > 0
    n = queries._feed(spark, small).count()
    assert spark.read.parquet(paths.silver).count() == n
    again = dataclasses.replace(paths, gold_in=paths.gold_out, gold_out=f"{out}/gold2")
    run_refresh(spark, again, queries.NOW)
    assert spark.read.parquet(paths.silver).count() == n


def test_incremental_pairs_plus_old_pairs_equal_all_pairs(spark, small):
    from aurum.operators.linkage import block_index, candidate_pairs, incremental_pairs, with_block_key
    from aurum.operators.standardize import standardize
    from aurum.plans import queries

    silver = standardize(queries._feed(spark, small), queries.NOW).dropDuplicates(["record_id"])
    t0 = F.lit(queries.INCREMENTAL_FROM).cast("timestamp")
    old, new = silver.where(F.col("ingest_time") < t0), silver.where(F.col("ingest_time") >= t0)
    key = ["left_record_id", "right_record_id"]

    def pairs(df):
        return {tuple(r) for r in candidate_pairs(with_block_key(df)).select(*key).collect()}

    formed = [tuple(r) for r in incremental_pairs(new, block_index(old)).select(*key).collect()]
    fresh = set(formed)
    assert len(fresh) == len(formed)
    assert not fresh & pairs(old)
    assert fresh | pairs(old) == pairs(silver)


def test_change_state_survives_compaction(spark, small, tmp_path):
    changes = spark.read.parquet(f"{small}/asset_changes.parquet")
    for part in range(5):
        changes.where(F.pmod("seq", F.lit(5)) == part).coalesce(1).write.parquet(str(tmp_path / "in" / str(part)))
    args = str(tmp_path / "in" / "*"), changes.schema, str(tmp_path / "state"), str(tmp_path / "checkpoint")
    stream_apply_cdc(spark, *args, compact_every=2)
    state = current_state(spark, args[2], compact_every=2)
    expected = apply_changes(changes).select(*state.columns)
    assert sorted(map(repr, state.collect())) == sorted(map(repr, expected.collect()))
