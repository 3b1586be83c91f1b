"""The golden-record job, step by step and end to end.

Steps pass DataFrames to each other; the current records, the accepted
pairs and the candidates are checkpointed (each feeds several later
steps), so a lost executor recomputes from the last checkpoint rather
than from the raw feed.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.functions.ids import uuid_from_key
from aurum.functions.text import clean_code, clean_identifier, trim_spaces
from aurum.operators.cdc import apply_changes
from aurum.operators.clusters import group_confidence, match_groups
from aurum.operators.current import current_records, latest_per_key, newest_first
from aurum.operators.history import merge_audit
from aurum.operators.ingest import ingest_landing, number_records, rows_after_marks, validate
from aurum.operators.linkage import DEFAULT_MATCH, MatchConfig, match_records
from aurum.operators.merge import conform_gold, contested_gold, merge
from aurum.operators.profiles import match_quality
from aurum.operators.reference import normalize_asset_type, with_domain_priority
from aurum.operators.standardize import standardize
from aurum.operators.survivorship import rules_from_table, survive, survive_with_lineage
from aurum.operators.verdicts import current_verdicts, judged_pairs
from aurum.schemas import BUSINESS_COLUMNS, GOLD_SCHEMA, SURVIVED_ATTRIBUTES
from aurum.session import checkpoint_dir
from aurum.sources.layout import write_date_partitioned
from aurum.sources.tables import read_layer, read_table

#: A feed is flagged when more than this share of its current records found no match.
MAX_UNMATCHED_RATE = 0.5


@dataclasses.dataclass
class Matched:
    """Current records with their accepted pairs and match groups."""

    current: DataFrame
    pairs: DataFrame
    groups: DataFrame
    verdicts: DataFrame | None = None

    @property
    def members(self) -> DataFrame:
        """Current records with ``group_id`` and ``group_size``."""
        return self.current.join(self.groups, "record_id")


def current_silver(feed: DataFrame, now: _dt.datetime) -> DataFrame:
    """Standardized current record of every source key."""
    return current_records(standardize(feed, now))


def match_and_group(
    feed: DataFrame, now: _dt.datetime, cfg: MatchConfig = DEFAULT_MATCH, reviews: DataFrame | None = None
) -> Matched:
    """Standardize, keep current records, match them and cluster the matches.

    With ``reviews``, steward verdicts overrule the score: confirmed pairs
    are joined and rejected ones are not.
    """
    checkpoint_dir(feed.sparkSession)
    # The current records feed both pair sides, the groups, survivorship and
    # the newest-member choice; materialize them once instead of rescanning
    # and re-ranking the whole feed for each.
    current = current_silver(feed, now).checkpoint()
    pairs = match_records(current, now, cfg)
    verdicts = None
    if reviews is not None:
        verdicts = current_verdicts(reviews, feed, current).checkpoint()
        pairs = judged_pairs(pairs, verdicts)
    pairs = pairs.checkpoint()
    groups = match_groups(current, pairs)
    return Matched(current, pairs, groups, verdicts)


def newest_member(members: DataFrame) -> DataFrame:
    """Per group, the ``record_source`` and ``ingest_time`` of its newest member."""
    order = F.struct(
        (-F.unix_micros("ingest_time")).alias("t"), F.col("record_id").alias("i")
    )
    return members.groupBy("group_id").agg(
        F.min_by("record_source", order).alias("record_source"),
        F.min_by("ingest_time", order).alias("ingest_time"),
    )


def group_candidates(
    matched: Matched,
    type_map: DataFrame,
    priorities: DataFrame,
    rules: DataFrame,
) -> DataFrame:
    """One golden candidate per match group, in the gold columns.

    All business columns survive by the policy table, the asset type then
    mapped to the golden enumeration; ``match_confidence`` is the group's
    weakest accepted pair; the id is derived from ``group_id``; source and
    timestamps come from the newest member.
    """
    members = with_domain_priority(matched.members, type_map, priorities)
    chosen = survive(members, rules_from_table(rules, BUSINESS_COLUMNS), BUSINESS_COLUMNS)
    chosen = normalize_asset_type(chosen, type_map, out="asset_type_norm")
    conf = group_confidence(matched.groups, matched.pairs)
    out = (
        chosen.join(newest_member(matched.members), "group_id")
        .join(conf, "group_id")
        .select(
            uuid_from_key("group_id").alias("asset_id"),
            *SURVIVED_ATTRIBUTES,
            F.col("asset_type_norm").alias("asset_type"),
            "country_of_issue",
            F.create_map().cast("map<string,string>").alias("attributes"),
            "record_source",
            F.col("ingest_time").alias("record_create_ts"),
            F.col("ingest_time").alias("record_update_ts"),
            F.lit(1).cast("bigint").alias("record_version"),
            "match_confidence",
            F.lit(None).cast(GOLD_SCHEMA["provenance"].dataType).alias("provenance"),
        )
    )
    return conform_gold(out)


def candidates_per_asset_id(feed: DataFrame, now: _dt.datetime, within: tuple[str, ...] = ()) -> DataFrame:
    """Golden candidates as the plain survivorship step forms them.

    The newest standardized row per raw ``asset_id`` across all feeds
    (NULL ids form one group) becomes a candidate whose id is derived
    from its ``record_id``.  Same-text keys of different feeds collapse.
    With ``within``, each value of those columns forms its own candidates
    and the columns follow the gold ones.
    """
    silver = standardize(feed, now).dropDuplicates(["record_id"])
    newest = latest_per_key(silver, [*within, "asset_id"], newest_first())
    return conform_gold(
        newest.select(
            uuid_from_key("record_id").alias("asset_id"),
            "name", "legal_name", "asset_type", "isin", "cusip", "sedol", "ticker",
            "issuer", "country_of_issue", "currency", "maturity_date",
            F.create_map().cast("map<string,string>").alias("attributes"),
            "record_source",
            F.col("ingest_time").alias("record_create_ts"),
            F.col("ingest_time").alias("record_update_ts"),
            F.lit(1).cast("bigint").alias("record_version"),
            F.lit(0.0).alias("match_confidence"),
            F.lit(None).cast(GOLD_SCHEMA["provenance"].dataType).alias("provenance"),
            *within,
        ),
        *within,
    )


@dataclasses.dataclass
class RefreshResult:
    """Everything one refresh produces; nothing is written yet."""

    silver: DataFrame
    matched: Matched
    candidates: DataFrame
    gold: DataFrame
    conflicts: DataFrame


def golden_refresh(
    feed: DataFrame,
    gold: DataFrame | None,
    type_map: DataFrame,
    priorities: DataFrame,
    rules: DataFrame,
    now: _dt.datetime,
    cfg: MatchConfig = DEFAULT_MATCH,
    on_conflict: str = "best",
    reviews: DataFrame | None = None,
) -> RefreshResult:
    """Raw feed records to the new gold table, in one call.

    With ``gold=None`` the job bootstraps: every candidate is inserted.
    ``reviews`` are steward verdicts that correct the match groups.
    """
    matched = match_and_group(feed, now, cfg, reviews)
    candidates = group_candidates(matched, type_map, priorities, rules).checkpoint()
    spark = feed.sparkSession
    if gold is None:
        gold = spark.createDataFrame([], GOLD_SCHEMA)
    new_gold = merge(gold, candidates, now, on_conflict=on_conflict)
    return RefreshResult(
        silver=standardize(feed, now),
        matched=matched,
        candidates=candidates,
        gold=new_gold,
        conflicts=contested_gold(gold, candidates),
    )


@dataclasses.dataclass(frozen=True)
class RefreshPaths:
    """Where one nightly refresh reads and writes.

    ``gold_in`` is the current gold table (absent on the first run);
    ``gold_out`` must be a new folder, since a Parquet table cannot be
    overwritten while it is being read.  Below ``reports``, if given, a run
    leaves its golden candidates, the reason for each of their values, records
    that failed validation, and match figures per feed.
    """

    feed: str
    reference: str
    gold_in: str | None
    gold_out: str
    silver: str
    matches: str
    audit: str
    conflicts: str
    reports: str | None = None


def silver_marks(spark, silver: str) -> DataFrame:
    """``record_source, high_water``: each feed's newest load in stored silver; empty before the first."""
    try:
        stored = spark.read.parquet(silver)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "record_source string, high_water timestamp")
    return stored.groupBy("record_source").agg(F.max("ingest_time").alias("high_water"))


def run_refresh(spark, paths: RefreshPaths, now: _dt.datetime, actor: str = "gold-nightly") -> RefreshResult:
    """The nightly job as one call: read, refresh, then write every output.

    Silver gets the rows loaded since each feed's newest stored row,
    partitioned by load date; matches and contested gold rows are replaced, the new gold table is written partitioned by
    ``asset_type``, and the merge's audit rows are appended last, after
    the gold they describe exists.
    """
    feed = read_layer(spark, paths.feed)
    gold = read_layer(spark, paths.gold_in) if paths.gold_in else None
    policy = [read_table(spark, paths.reference, t) for t in ("asset_type_map", "source_priorities", "survivorship_rules")]
    res = golden_refresh(feed, gold, *policy, now)
    new, _ = rows_after_marks(feed, silver_marks(spark, paths.silver).checkpoint())
    write_date_partitioned(standardize(new, now), paths.silver)
    res.matched.pairs.write.mode("overwrite").parquet(paths.matches)
    before = gold if gold is not None else spark.createDataFrame([], GOLD_SCHEMA)
    _write_merge(before, res.gold, res.conflicts, paths, actor, now)
    if paths.reports:
        _write_reports(feed, res, *policy, paths.reports, now)
    return res


def _write_reports(
    feed: DataFrame, res: RefreshResult, type_map: DataFrame, priorities: DataFrame, rules: DataFrame, root: str, now
) -> None:
    """Replace the run's candidates, reasons and invalid records, and append its match figures."""
    res.candidates.write.mode("overwrite").parquet(f"{root}/candidates")
    members = with_domain_priority(res.matched.members, type_map, priorities)
    reasons = survive_with_lineage(members, rules_from_table(rules, BUSINESS_COLUMNS), BUSINESS_COLUMNS)
    reasons.withColumn("asset_id", uuid_from_key("group_id")).write.mode("overwrite").parquet(f"{root}/reasons")
    invalid = validate(res.silver, feed).where("not is_valid")
    invalid.write.mode("overwrite").parquet(f"{root}/invalid_records")
    figures = match_quality(res.matched.current, res.matched.pairs, MAX_UNMATCHED_RATE)
    figures.withColumn("run_ts", F.lit(now).cast("timestamp")).write.mode("append").parquet(f"{root}/match_figures")


def _write_merge(before: DataFrame, gold: DataFrame, conflicts: DataFrame, paths: RefreshPaths, actor: str, now) -> None:
    """Write the merged gold table and its conflicts, then append audit rows of what was written."""
    gold.write.mode("errorifexists").partitionBy("asset_type").parquet(paths.gold_out)
    conflicts.write.mode("overwrite").parquet(paths.conflicts)
    written = before.sparkSession.read.schema(GOLD_SCHEMA).parquet(paths.gold_out)
    merge_audit(before, written, actor, now).write.mode("append").parquet(paths.audit)


def load_and_refresh(
    spark, root: str, feeds: dict[str, str], paths: RefreshPaths, quarantine: str, now: _dt.datetime
) -> RefreshResult:
    """Landed files to the new gold table, in one call.

    Records of files below ``root`` that bronze (``paths.feed``) lacks are
    appended to it, then the nightly job runs on all of bronze.  ``feeds``
    maps each feed to its file format.  ``quarantine`` lists the files that
    did not parse.  A run repeated after a failure loads no file twice.
    """
    landed, unparsed = ingest_landing(spark, root, feeds, now)
    number_records(landed, read_layer(spark, paths.feed)).write.mode("append").parquet(paths.feed)
    unparsed.write.mode("overwrite").parquet(quarantine)
    return run_refresh(spark, paths, now)


# Changes of source records to gold ---------------------------------------------------------

#: What a gold row takes from a change event; the change feed carries no legal name or score.
CHANGED_COLUMNS = ("name",)


def change_candidates(changes: DataFrame) -> DataFrame:
    """One golden candidate per source key that the change feed leaves undeleted.

    Ids derive from the source key; columns that the feed does not carry are NULL.
    """
    values = {
        "asset_id": uuid_from_key("asset_id"),
        "name": trim_spaces("name"),
        "isin": clean_identifier("isin"),
        "ticker": clean_code("ticker"),
        "currency": clean_code("currency"),
        "record_source": F.col("record_source"),
        "record_update_ts": F.col("change_ts"),
        "match_confidence": F.lit(0.0),
        "attributes": F.create_map(),
    }
    state = apply_changes(changes).where("not is_deleted")
    return conform_gold(state.select(*[values.get(c, F.lit(None)).alias(c) for c in GOLD_SCHEMA.names]))


def merge_changes(gold: DataFrame, changes: DataFrame, now: _dt.datetime) -> DataFrame:
    """Gold after the change feed's corrections; deleted source keys change no gold row."""
    return merge(gold, change_candidates(changes), now, updated_columns=CHANGED_COLUMNS)


def run_change_refresh(spark, changes: str, paths: RefreshPaths, now: _dt.datetime, actor: str = "gold-changes") -> None:
    """Merge the stored change feed into ``paths.gold_in`` and write gold, conflicts and audit rows."""
    gold = read_layer(spark, paths.gold_in)
    candidates = change_candidates(read_layer(spark, changes))
    merged = merge(gold, candidates, now, updated_columns=CHANGED_COLUMNS)
    _write_merge(gold, merged, contested_gold(gold, candidates), paths, actor, now)
