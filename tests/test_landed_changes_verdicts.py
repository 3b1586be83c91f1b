"""Landed files, change events and steward verdicts reach the golden records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aurum.functions.ids import uuid_from_key
from aurum.operators.clusters import match_groups
from aurum.operators.verdicts import current_verdicts, judged_pairs, with_rejected_pairs
from aurum.plans import golden, queries
from aurum.schemas import GOLD_COLUMNS
from aurum.sources.tables import read_table, table_path
from test_merge_values import by_id, day, gold_rows

NOW = queries.NOW


def test_verdicts_correct_the_groups(spark):
    # Made-up records: 1 and 2 deliver one source key, 2 is current; 8 and 9 have no key.
    keys = "record_id long, record_source string, asset_id string"
    rows = [(1, "oms", "a"), (2, "oms", "a"), (3, "oms", "b"), (4, "oms", "c"), (5, "oms", "d"), (6, "oms", "e"), (8, "oms", None), (9, "oms", None)]
    records = spark.createDataFrame(rows + rows[:1], keys)
    current = spark.createDataFrame(rows[1:], keys)
    reviews = spark.createDataFrame(
        [
            (1, 3, True, day(1)), (3, 2, False, day(2)),  # the later verdict rejects, on another delivery
            (5, 6, True, day(1)), (6, 5, False, day(1)),  # a tie rejects
            (8, 9, True, day(1)),
            (1, 2, False, day(3)),  # one source key: ignored
            (4, 77, True, day(3)),  # unknown record: ignored
        ],
        "left_record_id long, right_record_id long, is_match boolean, reviewed_at timestamp",
    )
    verdicts = current_verdicts(reviews, records, current)
    assert {tuple(r) for r in verdicts.collect()} == {(2, 3, False), (5, 6, False), (8, 9, True)}
    pairs = spark.createDataFrame(
        [(3, 2, 0.9), (2, 4, 0.9), (3, 4, 0.9), (5, 6, 0.9)], "left_record_id long, right_record_id long, overall_score double"
    )
    groups = with_rejected_pairs(match_groups(current, judged_pairs(pairs, verdicts)), verdicts)
    assert {tuple(r) for r in groups.collect()} == {
        (2, 2, 3, True), (3, 2, 3, True), (4, 2, 3, True), (5, 5, 1, False), (6, 6, 1, False), (8, 8, 2, False), (9, 8, 2, False),
    }


def test_no_verdicts_leave_the_groups(spark, small):
    feed, reviews = read_table(spark, small, "feed_records"), read_table(spark, small, "review_labels")
    plain = golden.match_and_group(feed, NOW).groups
    judged = golden.match_and_group(feed, NOW, reviews=reviews.limit(0)).groups
    assert set(map(tuple, plain.collect())) == set(map(tuple, judged.collect()))
    corrected = golden.golden_refresh(
        feed, None, *(read_table(spark, small, t) for t in ("asset_type_map", "source_priorities", "survivorship_rules")), NOW, reviews=reviews
    )
    assert corrected.gold.count() == corrected.matched.groups.select("group_id").distinct().count()


def test_change_feed_corrects_gold(spark):
    gold = gold_rows(spark, [{"asset_id": "g1", "name": "old", "legal_name": "Old Ltd", "isin": "US1", "match_confidence": 0.9}, {"asset_id": "g2", "isin": "US2", "name": "kept"}])
    columns = (
        "seq long, change_ts timestamp, record_source string, asset_id string, op string, name string, isin string, "
        "ticker string, currency string, face_value decimal(18,2), attributes_json string"
    )
    events = [
        (1, day(1), "custody", "K1", "I", "first", "us-1", " t ", None, None, None),
        (2, day(2), "custody", "K1", "U", " new ", "us-1", " t ", None, None, None),
        (3, day(1), "custody", "K2", "U", "gone", "US2", None, None, None, None),
        (4, day(1), "custody", "K2", "D", None, None, None, None, None, None),
        (5, day(3), "custody", "K3", "U", "fresh", "US3", "x", "eur", None, None),
    ]
    changes = spark.createDataFrame(events + events[:2], columns)
    once = golden.merge_changes(gold, changes, NOW)
    got = by_id(once)
    new_id = spark.range(1).select(uuid_from_key(F.lit("K3"))).first()[0]
    assert set(got) == {"g1", "g2", new_id}
    g1, fresh = got["g1"], got[new_id]
    assert (g1["name"], g1["legal_name"], g1["match_confidence"], g1["record_version"]) == ("new", "Old Ltd", 0.9, 2)
    assert got["g2"]["name"] == "kept" and got["g2"]["record_version"] == 1
    assert (fresh["ticker"], fresh["currency"], fresh["issuer"], fresh["match_confidence"], fresh["attributes"]) == ("X", "EUR", None, 0.0, {})
    again = by_id(golden.merge_changes(once, changes, NOW + dt.timedelta(days=1)))
    stamps = {"record_update_ts", "record_version", "provenance"}
    assert {i: [r[c] for c in GOLD_COLUMNS if c not in stamps] for i, r in again.items()} == {
        i: [r[c] for c in GOLD_COLUMNS if c not in stamps] for i, r in got.items()
    }


def test_landed_files_reach_gold_once(spark, small, tmp_path):
    bronze = read_table(spark, small, "feed_records")
    bronze.write.parquet(f"{tmp_path}/bronze")
    last = bronze.agg(F.max("record_id")).first()[0]
    # Made-up files: one repeated line, a face value that is no number, and a file cut off mid-way.
    for name, text in {
        "custody/2026/12/01/b.csv": "ASSET_ID,NAME,ISIN,FACE_VALUE\nZ1,Zeta One,ZZ01,12.5\nZ2,Zeta Two,ZZ02,n/a\nZ2,Zeta Two,ZZ02,n/a\n",
        "custody/2026/12/01/a.csv": "NAME,ASSET_ID,ISIN\nZeta Three,Z3,ZZ03\n",
        "oms/2026/12/01/c.json": '[{"asset_id": "9", "name": "cut',
    }.items():
        file = tmp_path / "in" / "landing" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text)

    def run(n: int):
        paths = golden.RefreshPaths(
            feed=f"{tmp_path}/bronze", reference=small, gold_in=table_path(small, "golden_assets"), gold_out=f"{tmp_path}/gold{n}",
            silver=f"{tmp_path}/silver", matches=f"{tmp_path}/matches", audit=f"{tmp_path}/audit", conflicts=f"{tmp_path}/conflicts",
            reports=f"{tmp_path}/reports",
        )
        golden.load_and_refresh(spark, f"{tmp_path}/in", {"custody": "csv", "oms": "json"}, paths, f"{tmp_path}/quarantine", NOW)
        return [spark.read.parquet(f"{tmp_path}/{t}") for t in ("bronze", "silver", f"gold{n}", "quarantine")]

    stored, silver, gold, quarantine = run(1)
    new = stored.where(F.col("record_id") > last).orderBy("record_id")
    assert [(r["record_id"] - last, r["asset_id"], r["face_value"] and float(r["face_value"])) for r in new.collect()] == [
        (1, "Z3", None), (2, "Z1", 12.5), (3, "Z2", None), (4, "Z2", None),
    ]
    assert gold.where("isin in ('ZZ01', 'ZZ02', 'ZZ03')").count() == 3
    assert [r["source_file"] for r in quarantine.collect()] == ["landing/oms/2026/12/01/c.json"]
    sizes = stored.count(), silver.count()
    reports = {t: spark.read.parquet(f"{tmp_path}/reports/{t}") for t in ("candidates", "reasons", "invalid_records", "match_figures")}
    assert reports["reasons"].select("asset_id").distinct().count() == reports["candidates"].count()
    zeta = reports["candidates"].where("isin = 'ZZ01'").join(reports["reasons"].where("attribute = 'isin'"), "asset_id").collect()
    assert [(r["value"], r["winner_source"], r["winner_record_id"]) for r in zeta] == [("ZZ01", "custody", last + 2)]
    assert reports["invalid_records"].where("size(reasons) = 0").count() == 0 < reports["invalid_records"].count()
    assert reports["match_figures"].where("record_source = 'custody'").count() == 1
    again = run(2)
    assert spark.read.parquet(f"{tmp_path}/reports/match_figures").where("record_source = 'custody'").count() == 2
    assert (again[0].count(), again[1].count()) == sizes
    assert set(again[2].select("asset_id").collect()) == set(gold.select("asset_id").collect())
