"""Ready-to-run jobs over one data folder.

Each function takes a SparkSession and the folder holding the stored
tables (``<root>/<table>.parquet``) and returns the job's result as a
lazy DataFrame.  Fixed parameters (the run clock, report windows) are
module constants so that every run over the same tables gives the same
answer; the operators they call take them as arguments.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.operators import cdc, linkage, profiles, reference
from aurum.operators.clusters import golden_ids, group_confidence, source_crosswalk
from aurum.operators.current import current_records, newest_first
from aurum.operators.fusion import duplicate_groups, fuse_duplicates
from aurum.operators.standardize import standardize
from aurum.operators.verdicts import with_rejected_pairs
from aurum.plans import golden
from aurum.schemas import BRONZE_COLUMNS, GOLD_COLUMNS
from aurum.session import DEFAULT_NOW, scratch_path, utc
from aurum.sources.layout import write_date_partitioned, write_zordered
from aurum.sources.serving import refresh_serving
from aurum.sources.tables import read_table

UTC = _dt.timezone.utc

#: Clock of every job that stamps rows.
NOW = DEFAULT_NOW
#: Point in time for the gold time-travel report.
GOLD_AS_OF = _dt.datetime(2026, 6, 1, tzinfo=UTC)
#: Time that the gold table is brought back to.
RESTORE_TO = _dt.datetime(2026, 7, 1, tzinfo=UTC)
#: Window ``(start, end]`` of the gold change feed.
CHANGES_FROM = _dt.datetime(2026, 5, 1, tzinfo=UTC)
CHANGES_TO = _dt.datetime(2026, 7, 1, tzinfo=UTC)
#: Commit time for the point-in-time view of custody source records.
SOURCE_STATE_AS_OF = _dt.datetime(2026, 10, 15, tzinfo=UTC)
#: Rows loaded from this time on are "new" for incremental pairing.
INCREMENTAL_FROM = _dt.datetime(2026, 11, 1, tzinfo=UTC)
#: Load cut-off for reprocessing from history.
REPROCESS_AS_OF = _dt.datetime(2026, 10, 31, tzinfo=UTC)
#: A record is late when loaded more than this many hours after extraction.
MAX_LAG_HOURS = 24.0
#: Score band of the steward review queue.
REVIEW_LOW, REVIEW_HIGH = 0.7, 0.85
#: Thresholds measured against steward verdicts.
THRESHOLDS = [0.80, 0.85, 0.90, 0.95]
#: SQL view over the newest serving copy, and files of the clustered copy.
SERVING_VIEW = "gold_serving"
CLUSTERED_FILES = 16
#: Name-gram Jaccard similarity for approximate candidates.
APPROX_SIMILARITY = 0.6


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(utc(spark), root, name)


def _feed(spark, root):
    return _t(spark, root, "feed_records")


def _current(spark, root):
    return golden.current_silver(_feed(spark, root), NOW)


def _matched(spark, root) -> golden.Matched:
    return golden.match_and_group(_feed(spark, root), NOW)


def _domain_members(spark, root, matched):
    return reference.with_domain_priority(
        matched.members, _t(spark, root, "asset_type_map"), _t(spark, root, "source_priorities")
    )


# Standardization and reference lookups ---------------------------------------------------


def standardize_bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Bronze feed rows to silver rows, one for one."""
    return standardize(_feed(spark, root), NOW)


def normalize_feed_datetimes(spark, root):
    """Each feed's extract-time text as one UTC timestamp, and the load lag."""
    return reference.normalize_datetimes(_feed(spark, root)).select(
        "record_id", "record_source", "extracted_at", "extracted_ts", "ingest_lag_seconds"
    )


def pack_vendor_attributes(spark, root):
    """Vendor JSON text as the string map of the gold ``attributes`` column."""
    rows = _feed(spark, root).dropDuplicates(["record_id"])
    return reference.pack_attributes(rows).select("record_id", "attributes", "parsed")


def map_asset_types(spark, root):
    """Feed asset-type labels mapped to the golden enumeration."""
    rows = _feed(spark, root).dropDuplicates(["record_id"])
    return reference.normalize_asset_type(rows, _t(spark, root, "asset_type_map")).select(
        "record_id", "asset_type", "asset_type_norm"
    )


def attach_source_priority(spark, root):
    """Each record's feed priority and trust for its asset domain."""
    rows = _feed(spark, root).dropDuplicates(["record_id"])
    out = reference.with_domain_priority(
        rows, _t(spark, root, "asset_type_map"), _t(spark, root, "source_priorities")
    )
    return out.select("record_id", "record_source", "domain", "priority", "trust")


def convert_face_value_usd(spark, root):
    """Face values in US dollars at the latest rate known at load time."""
    rows = _feed(spark, root).dropDuplicates(["record_id"]).withColumn(
        "ccy", F.upper(F.trim("currency"))
    )
    out = reference.convert_currency(rows, _t(spark, root, "fx_rates"))
    return out.select("record_id", "ccy", "face_value", "usd_rate", "face_value_usd")


def resolve_issuer_entity_ids(spark, root):
    """Cleaned legal-entity ids with known aliases replaced."""
    rows = _feed(spark, root).dropDuplicates(["record_id"])
    out = reference.resolve_entity_ids(rows, _t(spark, root, "entity_crosswalk"))
    return out.select("record_id", "lei_clean", "entity_id")


def issuer_face_value_usd(spark, root):
    """Custody holdings in US dollars per resolved issuer entity."""
    cur = current_records(_feed(spark, root)).where(F.col("record_source") == "custody")
    cur = cur.withColumn("ccy", F.upper(F.trim("currency")))
    conv = reference.convert_currency(cur, _t(spark, root, "fx_rates"))
    ent = reference.resolve_entity_ids(conv, _t(spark, root, "entity_crosswalk"))
    return ent.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("face_value_usd").cast("decimal(38,8)").alias("face_value_usd"),
        F.count_if(F.col("face_value").isNotNull() & F.col("face_value_usd").isNull())
        .cast("bigint").alias("n_unconverted"),
    )


# Bronze hygiene and profiles ---------------------------------------------------------------


def record_change_history(spark, root):
    """Columns changed by each redelivery of a source key."""
    return profiles.record_change_history(_feed(spark, root))


def source_key_collisions(spark, root):
    """Feed keys whose text more than one feed uses."""
    return profiles.source_key_collisions(_feed(spark, root))


def attribute_completeness_by_source(spark, root):
    """Fill rate of each business attribute per feed."""
    return profiles.completeness_by_source(_feed(spark, root))


def late_arrival_report(spark, root):
    """Late and unreadable extract times per feed and load day."""
    rows = reference.normalize_datetimes(_feed(spark, root).dropDuplicates(["record_id"]))
    return profiles.late_arrivals(rows, MAX_LAG_HOURS)


def source_freshness(spark, root):
    """Last delivery, files, loads and rows past the mark per feed."""
    return profiles.source_freshness(_feed(spark, root), _t(spark, root, "load_marks"), NOW)


# Matching ----------------------------------------------------------------------------------


def match_silver_records(spark, root):
    """Accepted pairs of current records."""
    return linkage.match_records(_current(spark, root), NOW)


def block_size_profile(spark, root):
    """Records, feeds and pairs per block key."""
    return linkage.block_profile(_current(spark, root))


def score_name_similarity(spark, root):
    """Name similarity of every reviewed pair."""
    silver = standardize(_feed(spark, root), NOW)
    return linkage.score_reviewed_names(_t(spark, root, "review_labels"), silver)


def steward_review_queue(spark, root):
    """Near-miss pairs no steward has reviewed."""
    return linkage.near_misses(
        _current(spark, root), _t(spark, root, "review_labels"), REVIEW_LOW, REVIEW_HIGH
    )


def match_precision_recall(spark, root):
    """Precision and recall of the score rule against steward verdicts."""
    silver = standardize(_feed(spark, root), NOW)
    return linkage.precision_recall(_t(spark, root, "review_labels"), silver, THRESHOLDS)


def incremental_candidate_pairs(spark, root):
    """Block pairs that involve at least one newly loaded record."""
    silver = standardize(_feed(spark, root), NOW).dropDuplicates(["record_id"])
    old = silver.where(F.col("ingest_time") < F.lit(INCREMENTAL_FROM).cast("timestamp"))
    new = silver.where(F.col("ingest_time") >= F.lit(INCREMENTAL_FROM).cast("timestamp"))
    index = linkage.block_index(old)
    return linkage.incremental_pairs(new, index)


def match_quality_metrics(spark, root):
    """Matched and unmatched current records per feed."""
    current = _current(spark, root)
    pairs = linkage.match_records(current, NOW)
    return profiles.match_quality(current, pairs, golden.MAX_UNMATCHED_RATE)


def learned_pair_classifier(spark, root):
    """Held-out match probabilities from a model trained on steward verdicts."""
    from aurum.operators.learning import held_out_probabilities

    silver = standardize(_feed(spark, root), NOW)
    return held_out_probabilities(_t(spark, root, "review_labels"), silver)


# Groups and survivorship -------------------------------------------------------------------


def match_groups_components(spark, root):
    """Match group and group size of every current record."""
    return _matched(spark, root).groups


def regroup_by_steward_verdicts(spark, root):
    """Match groups corrected by steward verdicts, marking those that still join a rejected pair."""
    m = golden.match_and_group(_feed(spark, root), NOW, reviews=_t(spark, root, "review_labels"))
    return with_rejected_pairs(m.groups, m.verdicts)


def golden_source_crosswalk(spark, root):
    """Feed keys behind each golden record."""
    return source_crosswalk(_matched(spark, root).members)


def group_match_confidence(spark, root):
    """Weakest accepted pair of each match group."""
    m = _matched(spark, root)
    return group_confidence(m.groups, m.pairs)


def deterministic_golden_ids(spark, root):
    """Stable golden id of each match group."""
    return golden_ids(_matched(spark, root).groups)


def cross_source_coverage(spark, root):
    """Groups and records per exact set of describing feeds."""
    return profiles.cross_source_coverage(_matched(spark, root).members)


def identifier_disagreements(spark, root):
    """Groups whose members disagree on an identifier."""
    return profiles.identifier_disagreements(_matched(spark, root).members)


def attribute_conflict_rates(spark, root):
    """How often group members disagree, per attribute."""
    return profiles.attribute_conflict_rates(_matched(spark, root).members)


# Candidates and merge ----------------------------------------------------------------------


def build_golden_candidates(spark, root):
    """Newest record per raw asset id as a golden candidate."""
    return golden.candidates_per_asset_id(_feed(spark, root), NOW)


def fuse_duplicate_gold(spark, root):
    """Gold with one row per asset: rows that share an identifier fused."""
    gold = _t(spark, root, "golden_assets")
    return fuse_duplicates(gold, duplicate_groups(gold), NOW)


def golden_record_refresh(spark, root):
    """The nightly job: feed records to the updated gold table."""
    res = golden.golden_refresh(
        _feed(spark, root),
        _t(spark, root, "golden_assets"),
        _t(spark, root, "asset_type_map"),
        _t(spark, root, "source_priorities"),
        _t(spark, root, "survivorship_rules"),
        NOW,
    )
    return res.gold


def apply_cdc_to_gold(spark, root):
    """Gold with the corrections of custody's change feed."""
    return golden.merge_changes(_t(spark, root, "golden_assets"), _t(spark, root, "asset_changes"), NOW)


def full_reconcile(spark, root):
    """Existing and rebuilt golden records labelled new, changed, same or orphaned."""
    from aurum.plans.reconcile import reconcile

    return reconcile(
        _feed(spark, root),
        _t(spark, root, "golden_assets"),
        _t(spark, root, "asset_type_map"),
        _t(spark, root, "source_priorities"),
        _t(spark, root, "survivorship_rules"),
        NOW,
    )


def reprocess_as_of(spark, root):
    """Fresh gold rebuilt from the feed records loaded by a past time."""
    feed = _feed(spark, root).where(
        F.col("ingest_time") <= F.lit(REPROCESS_AS_OF).cast("timestamp")
    )
    res = golden.golden_refresh(
        feed, None,
        _t(spark, root, "asset_type_map"),
        _t(spark, root, "source_priorities"),
        _t(spark, root, "survivorship_rules"),
        NOW,
    )
    return res.gold


# Gold reports and history ------------------------------------------------------------------


def maturity_ladder(spark, root):
    """Gold assets maturing per year and currency."""
    return profiles.maturity_ladder(_t(spark, root, "golden_assets"))


def gold_summary_by_type_country(spark, root):
    """Gold by asset type and country of issue."""
    return profiles.gold_summary(_t(spark, root, "golden_assets"))


def gold_identifier_index(spark, root):
    """Golden ids per identifier value."""
    return profiles.identifier_index(_t(spark, root, "golden_assets"))


def refresh_serving_copy(spark, root):
    """Every gold row and column, read back from the new copy that the SQL view shows."""
    gold = _t(spark, root, "golden_assets")
    refresh_serving(spark, gold, scratch_path(spark, "serving"), SERVING_VIEW)
    return spark.table(SERVING_VIEW)


def gold_clustered_layout(spark, root):
    """Gold read back from a copy clustered on three common filter columns."""
    path = scratch_path(spark, "gold-clustered")
    write_zordered(_t(spark, root, "golden_assets"), path, ["asset_type", "country_of_issue", "isin"], CLUSTERED_FILES)
    return spark.read.parquet(path).select(*GOLD_COLUMNS)


def silver_date_partition_layout(spark, root):
    """Silver read back from folders of its UTC load year, month and day."""
    path = scratch_path(spark, "silver-by-date")
    write_date_partitioned(standardize(_feed(spark, root), NOW), path)
    return spark.read.parquet(path).select("record_id", "ingest_time", "year", "month", "day")


# Change data capture -----------------------------------------------------------------------


def apply_source_cdc(spark, root):
    """Custody source records after the change feed."""
    return cdc.apply_changes(_t(spark, root, "asset_changes"))


def source_state_as_of(spark, root):
    """Custody source records as of a past commit time."""
    return cdc.state_as_of(_t(spark, root, "asset_changes"), SOURCE_STATE_AS_OF)


def cdc_anomaly_report(spark, root):
    """Custody keys with an irregular change feed."""
    return cdc.anomaly_report(_t(spark, root, "asset_changes"))
