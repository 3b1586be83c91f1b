"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant states, over the stored tables registered as views under
their own names, what the job of the same name in
:mod:`aurum.plans.queries` returns with that module's fixed parameters.
The tests run both and compare; the SQL is a statement of the result,
not how the jobs compute it.
"""

from __future__ import annotations

#: The run clock of the jobs, as SQL text (UTC).
NOW = "TIMESTAMPTZ '2026-12-04 00:00:00+00'"

#: Bronze rows standardized to silver (a CTE body; one row per bronze row).
_SILVER = f"""
SELECT record_id, record_source, asset_id,
       trim(name, ' ') AS name,
       nullif(trim(regexp_replace(regexp_replace(upper(name), '[^A-Z0-9 ]', '', 'g'), ' +', ' ', 'g'), ' '), '') AS name_norm,
       legal_name, asset_type,
       nullif(regexp_replace(upper(isin), '[^A-Z0-9]', '', 'g'), '') AS isin,
       nullif(regexp_replace(upper(cusip), '[^A-Z0-9]', '', 'g'), '') AS cusip,
       nullif(regexp_replace(upper(sedol), '[^A-Z0-9]', '', 'g'), '') AS sedol,
       upper(trim(ticker, ' ')) AS ticker,
       issuer, issuer_lei, country_of_issue,
       upper(trim(currency, ' ')) AS currency,
       CASE WHEN regexp_full_match(maturity_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN CAST(try_strptime(maturity_date, '%Y-%m-%d') AS DATE) END AS maturity_date,
       face_value, attributes_json, extracted_at, ingest_time, source_file,
       {NOW} AS standardized_ts
FROM feed_records
"""

_DISTINCT_FEED = "SELECT * FROM feed_records QUALIFY row_number() OVER (PARTITION BY record_id) = 1"

_CURRENT = f"""
WITH silver AS ({_SILVER}),
d AS (SELECT * FROM silver QUALIFY row_number() OVER (PARTITION BY record_id) = 1)
SELECT * FROM d
QUALIFY row_number() OVER (
    PARTITION BY record_source, asset_id, CASE WHEN asset_id IS NULL THEN record_id END
    ORDER BY ingest_time DESC, record_id) = 1
"""

STANDARDIZE_BRONZE_TO_SILVER = _SILVER

MAP_ASSET_TYPES = f"""
SELECT d.record_id, d.asset_type, coalesce(m.asset_type, 'OTHER') AS asset_type_norm
FROM ({_DISTINCT_FEED}) d
LEFT JOIN asset_type_map m ON m.feed_label = upper(trim(d.asset_type, ' '))
"""

ATTACH_SOURCE_PRIORITY = f"""
WITH t AS ({MAP_ASSET_TYPES}),
r AS (SELECT t.record_id, f.record_source, t.asset_type_norm AS domain
      FROM t JOIN ({_DISTINCT_FEED}) f USING (record_id)),
p AS (SELECT DISTINCT record_source, domain, priority, trust FROM source_priorities)
SELECT r.record_id, r.record_source, r.domain,
       coalesce(a.priority, b.priority) AS priority,
       CASE WHEN a.priority IS NOT NULL THEN a.trust ELSE b.trust END AS trust
FROM r
LEFT JOIN p a ON a.record_source = r.record_source AND a.domain = r.domain
LEFT JOIN p b ON b.record_source = r.record_source AND b.domain = '*'
"""

CONVERT_FACE_VALUE_USD = f"""
WITH d AS (SELECT record_id, upper(trim(currency, ' ')) AS ccy, face_value, ingest_time
           FROM ({_DISTINCT_FEED}))
SELECT d.record_id, d.ccy, d.face_value, r.usd_rate, d.face_value * r.usd_rate AS face_value_usd
FROM d ASOF LEFT JOIN fx_rates r ON r.currency = d.ccy AND d.ingest_time >= r.valid_from
"""

RESOLVE_ISSUER_ENTITY_IDS = f"""
WITH d AS (SELECT record_id,
                  nullif(regexp_replace(upper(issuer_lei), '[^A-Z0-9]', '', 'g'), '') AS lei_clean
           FROM ({_DISTINCT_FEED}))
SELECT d.record_id, d.lei_clean, coalesce(x.entity_id, d.lei_clean) AS entity_id
FROM d LEFT JOIN entity_crosswalk x ON x.alias = d.lei_clean
"""

ISSUER_FACE_VALUE_USD = f"""
WITH cur AS ({_CURRENT}),
c AS (SELECT cur.record_id, upper(trim(f.currency, ' ')) AS ccy, cur.face_value, cur.ingest_time,
             nullif(regexp_replace(upper(cur.issuer_lei), '[^A-Z0-9]', '', 'g'), '') AS lei_clean
      FROM cur JOIN ({_DISTINCT_FEED}) f USING (record_id)
      WHERE cur.record_source = 'custody'),
v AS (SELECT c.*, c.face_value * r.usd_rate AS usd
      FROM c ASOF LEFT JOIN fx_rates r ON r.currency = c.ccy AND c.ingest_time >= r.valid_from)
SELECT coalesce(x.entity_id, v.lei_clean) AS entity_id,
       count(*) AS n_records,
       sum(v.usd) AS face_value_usd,
       count(*) FILTER (WHERE v.face_value IS NOT NULL AND v.usd IS NULL) AS n_unconverted
FROM v LEFT JOIN entity_crosswalk x ON x.alias = v.lei_clean
GROUP BY 1
"""

DEDUPE_BRONZE_DELIVERIES = """
WITH first_load AS (SELECT source_file, min(ingest_time) AS t FROM feed_records GROUP BY 1)
SELECT f.* FROM feed_records f JOIN first_load l
  ON f.source_file = l.source_file AND f.ingest_time = l.t
QUALIFY row_number() OVER (PARTITION BY f.record_id) = 1
"""

SOURCE_KEY_COLLISIONS = f"""
SELECT asset_id, list(DISTINCT record_source ORDER BY record_source) AS sources, count(*) AS n_records
FROM ({_DISTINCT_FEED})
WHERE asset_id IS NOT NULL
GROUP BY asset_id
HAVING count(DISTINCT record_source) >= 2
"""

_TEXT_ATTRS = [
    "name", "legal_name", "asset_type", "isin", "cusip", "sedol", "ticker", "issuer",
    "issuer_lei", "country_of_issue", "currency", "maturity_date", "attributes_json",
]

ATTRIBUTE_COMPLETENESS_BY_SOURCE = (
    "WITH d AS (" + _DISTINCT_FEED + ")\n"
    + "\nUNION ALL\n".join(
        [
            f"SELECT record_source, '{a}' AS attribute, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE {a} IS NOT NULL AND trim({a}, ' ') <> '') AS n_filled, "
            f"n_filled / n_rows AS fill_rate FROM d GROUP BY record_source"
            for a in _TEXT_ATTRS
        ]
        + [
            "SELECT record_source, 'face_value' AS attribute, count(*) AS n_rows, "
            "count(face_value) AS n_filled, n_filled / n_rows AS fill_rate FROM d GROUP BY record_source"
        ]
    )
)

SOURCE_FRESHNESS = f"""
SELECT f.record_source,
       max(f.ingest_time) AS last_ingest_time,
       count(DISTINCT f.source_file) AS n_files,
       count(DISTINCT (f.source_file, f.ingest_time)) AS n_loads,
       any_value(m.high_water) AS high_water,
       count(*) FILTER (WHERE m.high_water IS NULL OR f.ingest_time > m.high_water) AS n_rows_after_mark,
       CAST(floor(epoch({NOW} - max(f.ingest_time)) / 86400) AS BIGINT) AS days_since_last
FROM feed_records f LEFT JOIN load_marks m USING (record_source)
GROUP BY f.record_source
"""

INCREMENTAL_LOAD_BY_WATERMARK = """
SELECT f.* FROM feed_records f LEFT JOIN load_marks m USING (record_source)
WHERE m.high_water IS NULL OR f.ingest_time > m.high_water
"""

RECORD_CHANGE_HISTORY = (
    "WITH d AS (" + _DISTINCT_FEED + " ),\n"
    "o AS (SELECT *, lag(record_id) OVER w AS prev_record_id"
    + "".join(f", lag({c}) OVER w AS p_{c}" for c in _TEXT_ATTRS + ["face_value"])
    + " FROM d WHERE asset_id IS NOT NULL"
    " WINDOW w AS (PARTITION BY record_source, asset_id ORDER BY ingest_time, record_id))\n"
    "SELECT record_id, record_source, asset_id, prev_record_id, list_filter(["
    + ", ".join(
        f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END"
        for c in [
            "name", "legal_name", "asset_type", "isin", "cusip", "sedol", "ticker", "issuer",
            "issuer_lei", "country_of_issue", "currency", "maturity_date", "face_value",
            "attributes_json",
        ]
    )
    + "], lambda x: x IS NOT NULL) AS changed_columns FROM o WHERE prev_record_id IS NOT NULL"
)

BUILD_GOLDEN_CANDIDATES = f"""
WITH silver AS ({_SILVER}),
d AS (SELECT * FROM silver QUALIFY row_number() OVER (PARTITION BY record_id) = 1),
n AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY ingest_time DESC, record_id) = 1),
h AS (SELECT *, md5(CAST(record_id AS VARCHAR)) AS m FROM n)
SELECT substr(m, 1, 8) || '-' || substr(m, 9, 4) || '-' || substr(m, 13, 4) || '-' || substr(m, 17, 4)
         || '-' || substr(m, 21, 12) AS asset_id,
       name, legal_name, asset_type, isin, cusip, sedol, ticker, issuer, country_of_issue, currency,
       maturity_date, MAP {{}}::MAP(VARCHAR, VARCHAR) AS attributes, record_source,
       ingest_time AS record_create_ts, ingest_time AS record_update_ts,
       CAST(1 AS BIGINT) AS record_version, CAST(0.0 AS DOUBLE) AS match_confidence,
       CAST(NULL AS STRUCT(last_sources VARCHAR[], last_match_ts TIMESTAMPTZ)) AS provenance
FROM h
"""

MATCH_SILVER_RECORDS = f"""
WITH cur AS ({_CURRENT}),
k AS (SELECT record_id, ingest_time, name_norm, isin,
             nullif(concat_ws('_', substr(name_norm, 1, 6), substr(isin, 1, 2)), '') AS block_key
      FROM cur),
p AS (SELECT l.record_id AS left_record_id, r.record_id AS right_record_id,
             CASE WHEN l.name_norm IS NULL OR r.name_norm IS NULL THEN 0.0
                  ELSE jaro_winkler_similarity(l.name_norm, r.name_norm) END AS name_sim,
             CASE WHEN l.isin IS NOT NULL AND l.isin = r.isin THEN 1.0 ELSE 0.0 END AS isin_match
      FROM k l JOIN k r ON l.block_key = r.block_key
       AND (l.ingest_time < r.ingest_time OR (l.ingest_time = r.ingest_time AND l.record_id < r.record_id)))
SELECT left_record_id, right_record_id, name_sim, isin_match,
       round(0.7::DOUBLE * name_sim + 0.3::DOUBLE * isin_match, 9) AS overall_score,
       {NOW} AS match_ts
FROM p WHERE round(0.7::DOUBLE * name_sim + 0.3::DOUBLE * isin_match, 9) >= 0.85
"""

BLOCK_SIZE_PROFILE = f"""
WITH cur AS ({_CURRENT}),
k AS (SELECT record_source,
             nullif(concat_ws('_', substr(name_norm, 1, 6), substr(isin, 1, 2)), '') AS block_key
      FROM cur)
SELECT block_key, count(*) AS n_records, count(DISTINCT record_source) AS n_sources,
       CASE WHEN block_key IS NULL THEN 0 ELSE count(*) * (count(*) - 1) // 2 END AS n_pairs
FROM k GROUP BY block_key
"""

APPLY_SOURCE_CDC = """
WITH e AS (SELECT * FROM asset_changes QUALIFY row_number() OVER (PARTITION BY seq) = 1),
w AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY seq DESC) = 1)
SELECT asset_id, record_source, seq, change_ts, op = 'D' AS is_deleted,
       CASE WHEN op <> 'D' THEN name END AS name, CASE WHEN op <> 'D' THEN isin END AS isin,
       CASE WHEN op <> 'D' THEN ticker END AS ticker, CASE WHEN op <> 'D' THEN currency END AS currency,
       CASE WHEN op <> 'D' THEN face_value END AS face_value,
       CASE WHEN op <> 'D' THEN attributes_json END AS attributes_json
FROM w
"""

SOURCE_STATE_AS_OF = APPLY_SOURCE_CDC.replace(
    "SELECT * FROM asset_changes", "SELECT * FROM asset_changes WHERE change_ts <= TIMESTAMPTZ '2026-10-15 00:00:00+00'"
)

MATURITY_LADDER = """
SELECT currency, CAST(year(maturity_date) AS INTEGER) AS maturity_year, count(*) AS n_assets,
       count(isin) AS n_with_isin, min(maturity_date) AS first_maturity, max(maturity_date) AS last_maturity
FROM golden_assets WHERE maturity_date IS NOT NULL GROUP BY 1, 2
"""

GOLD_SUMMARY_BY_TYPE_COUNTRY = """
SELECT asset_type, country_of_issue, count(*) AS n_assets, count(isin) AS n_with_isin,
       avg(match_confidence) AS avg_match_confidence, max(record_update_ts) AS last_update,
       max(record_version) AS max_version
FROM golden_assets GROUP BY 1, 2
"""

GOLD_IDENTIFIER_INDEX = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS identifier, {c} AS value, list(DISTINCT asset_id ORDER BY asset_id) AS asset_ids, "
    f"count(DISTINCT asset_id) AS n_assets FROM golden_assets WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in ["isin", "cusip", "sedol", "ticker"]
)

GOLD_VERSION_HISTORY = """
WITH a AS (SELECT DISTINCT * FROM gold_audit)
SELECT asset_id, count(DISTINCT record_version) AS n_versions, min(merge_ts) AS first_merge_ts,
       max(merge_ts) AS last_merge_ts, count(DISTINCT actor) AS n_actors,
       count(*) FILTER (WHERE starts_with(actor, 'steward-')) AS steward_edits,
       arg_max(action, record_version) AS last_action
FROM a GROUP BY asset_id
"""

GOLD_AS_OF = """
WITH a AS (SELECT DISTINCT * FROM gold_audit WHERE merge_ts <= TIMESTAMPTZ '2026-06-01 00:00:00+00'),
w AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY record_version DESC) = 1)
SELECT asset_id, record_version, new_values.name AS name, new_values.legal_name AS legal_name,
       new_values.isin AS isin, new_values.ticker AS ticker, new_values.issuer AS issuer,
       new_values.currency AS currency, new_values.match_confidence AS match_confidence,
       merge_ts AS last_merge_ts, actor
FROM w
"""

_CHANGE_FIELDS = ["name", "legal_name", "isin", "ticker", "issuer", "currency", "match_confidence"]

GOLD_CHANGES_BETWEEN = (
    """
WITH a AS (SELECT DISTINCT * FROM gold_audit),
t AS (SELECT TIMESTAMPTZ '2026-05-01 00:00:00+00' AS t1, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS t2),
ids AS (SELECT DISTINCT asset_id FROM a, t WHERE merge_ts > t1 AND merge_ts <= t2),
b AS (SELECT a.* FROM a, t WHERE merge_ts <= t1
      QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY record_version DESC) = 1),
f AS (SELECT a.* FROM a, t WHERE merge_ts <= t2
      QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY record_version DESC) = 1),
w AS (SELECT asset_id, count(*) AS n_changes, list(DISTINCT actor ORDER BY actor) AS actors
      FROM a, t WHERE merge_ts > t1 AND merge_ts <= t2 GROUP BY asset_id)
SELECT ids.asset_id,
       CASE WHEN b.record_version IS NULL THEN 'inserted' ELSE 'updated' END AS change_kind,
       b.record_version AS before_version, f.record_version AS after_version, w.n_changes,
       list_sort(list_filter(["""
    + ", ".join(
        f"CASE WHEN (b.record_version IS NULL AND f.new_values.{c} IS NOT NULL) OR "
        f"(b.record_version IS NOT NULL AND f.new_values.{c} IS DISTINCT FROM b.new_values.{c}) THEN '{c}' END"
        for c in _CHANGE_FIELDS
    )
    + """], lambda x: x IS NOT NULL)) AS changed_fields,
       w.actors
FROM ids JOIN f USING (asset_id) JOIN w USING (asset_id) LEFT JOIN b USING (asset_id)
"""
)

CDC_ANOMALY_REPORT = """
WITH e AS (SELECT * FROM asset_changes QUALIFY row_number() OVER (PARTITION BY seq) = 1),
rows AS (SELECT asset_id, count(*) AS n_rows FROM asset_changes GROUP BY asset_id),
inv AS (SELECT x.asset_id, count(DISTINCT x.seq) AS n_inv FROM e x JOIN e y
          ON x.asset_id = y.asset_id AND y.seq < x.seq AND y.change_ts > x.change_ts GROUP BY x.asset_id),
aft AS (SELECT x.asset_id, count(DISTINCT x.seq) AS n_aft FROM e x JOIN e y
          ON x.asset_id = y.asset_id AND y.op = 'D' AND x.op IN ('I', 'U') AND x.seq > y.seq GROUP BY x.asset_id),
k AS (SELECT asset_id, count(*) AS n_events, bool_or(op = 'I') AS has_insert,
             arg_max(op, seq) = 'D' AS ends_deleted FROM e GROUP BY asset_id)
SELECT k.asset_id, k.n_events, rows.n_rows - k.n_events AS n_repeats,
       coalesce(inv.n_inv, 0) AS n_ts_inversions, coalesce(aft.n_aft, 0) AS n_after_delete,
       NOT k.has_insert AS never_inserted, k.ends_deleted
FROM k JOIN rows USING (asset_id) LEFT JOIN inv USING (asset_id) LEFT JOIN aft USING (asset_id)
WHERE rows.n_rows > k.n_events OR inv.n_inv > 0 OR aft.n_aft > 0 OR NOT k.has_insert
"""

_EXTRACTED_TS = """
CASE
  WHEN regexp_full_match(extracted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
    THEN try_strptime(extracted_at || '+00:00', '%Y-%m-%dT%H:%M:%SZ%z')
  WHEN regexp_full_match(extracted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')
    THEN try_strptime(extracted_at, '%Y-%m-%d %H:%M:%S%z')
  WHEN regexp_full_match(extracted_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(extracted_at || ' +00:00', '%d/%m/%Y %H:%M:%S %z')
  WHEN regexp_full_match(extracted_at, '[0-9]{10,13}')
    THEN make_timestamptz(CAST(extracted_at AS BIGINT) * 1000)
END"""

NORMALIZE_FEED_DATETIMES = f"""
WITH p AS (SELECT record_id, record_source, extracted_at, ingest_time, {_EXTRACTED_TS} AS extracted_ts
           FROM feed_records)
SELECT record_id, record_source, extracted_at, extracted_ts,
       CAST(floor(epoch_us(ingest_time - extracted_ts) / 1000000) AS BIGINT) AS ingest_lag_seconds
FROM p
"""

LATE_ARRIVAL_REPORT = f"""
WITH p AS (SELECT record_source, ingest_time, {_EXTRACTED_TS} AS extracted_ts
           FROM ({_DISTINCT_FEED})),
l AS (SELECT record_source, CAST(ingest_time AS DATE) AS load_date, extracted_ts,
             CAST(floor(epoch_us(ingest_time - extracted_ts) / 1000000) AS BIGINT) AS lag FROM p)
SELECT record_source, load_date, count(*) AS n_rows,
       count(*) FILTER (WHERE lag > 24 * 3600) AS n_late,
       count(*) FILTER (WHERE extracted_ts IS NULL) AS n_unparsed,
       max(lag) AS max_lag_seconds
FROM l GROUP BY 1, 2
"""

SCORE_NAME_SIMILARITY = f"""
WITH s AS (SELECT record_id, any_value(name_norm) AS name_norm FROM ({_SILVER}) GROUP BY record_id),
p AS (SELECT DISTINCT left_record_id, right_record_id FROM review_labels)
SELECT p.left_record_id, p.right_record_id, l.name_norm AS left_name_norm, r.name_norm AS right_name_norm,
       CASE WHEN l.name_norm IS NULL OR r.name_norm IS NULL THEN 0.0
            ELSE jaro_winkler_similarity(l.name_norm, r.name_norm) END AS name_sim
FROM p LEFT JOIN s l ON l.record_id = p.left_record_id LEFT JOIN s r ON r.record_id = p.right_record_id
"""

MATCH_PRECISION_RECALL = f"""
WITH s AS (SELECT record_id, any_value(name_norm) AS name_norm, any_value(isin) AS isin
           FROM ({_SILVER}) GROUP BY record_id),
f AS (SELECT least(left_record_id, right_record_id) AS lo, greatest(left_record_id, right_record_id) AS hi,
             reviewed_at, is_match FROM review_labels),
v AS (SELECT lo, hi, count(*) = 1 AND bool_and(is_match) AS is_match FROM f
      WHERE (lo, hi, reviewed_at) IN (SELECT lo, hi, max(reviewed_at) FROM f GROUP BY lo, hi)
      GROUP BY lo, hi),
sc AS (SELECT v.is_match, round(0.7::DOUBLE * CASE WHEN l.name_norm IS NULL OR r.name_norm IS NULL THEN 0.0
              ELSE jaro_winkler_similarity(l.name_norm, r.name_norm) END
              + 0.3::DOUBLE * CASE WHEN l.isin IS NOT NULL AND l.isin = r.isin THEN 1.0 ELSE 0.0 END, 9) AS score
       FROM v LEFT JOIN s l ON l.record_id = v.lo LEFT JOIN s r ON r.record_id = v.hi),
t AS (SELECT unnest([0.80, 0.85, 0.90, 0.95])::DOUBLE AS threshold),
c AS (SELECT threshold, count(*) AS n_pairs,
             count(*) FILTER (WHERE score >= threshold AND is_match) AS tp,
             count(*) FILTER (WHERE score >= threshold AND NOT is_match) AS fp,
             count(*) FILTER (WHERE NOT score >= threshold AND is_match) AS fn
      FROM t, sc GROUP BY threshold)
SELECT threshold, n_pairs, tp, fp, fn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c
"""

STEWARD_REVIEW_QUEUE = f"""
WITH cur AS ({_CURRENT}),
k AS (SELECT record_id, ingest_time, name_norm, isin,
             nullif(concat_ws('_', substr(name_norm, 1, 6), substr(isin, 1, 2)), '') AS block_key
      FROM cur),
p AS (SELECT l.record_id AS left_record_id, r.record_id AS right_record_id, l.block_key,
             l.name_norm AS left_name_norm, r.name_norm AS right_name_norm, l.isin AS left_isin, r.isin AS right_isin,
             round(0.7::DOUBLE * CASE WHEN l.name_norm IS NULL OR r.name_norm IS NULL THEN 0.0
                   ELSE jaro_winkler_similarity(l.name_norm, r.name_norm) END
                   + 0.3::DOUBLE * CASE WHEN l.isin IS NOT NULL AND l.isin = r.isin THEN 1.0 ELSE 0.0 END, 9)
               AS overall_score
      FROM k l JOIN k r ON l.block_key = r.block_key
       AND (l.ingest_time < r.ingest_time OR (l.ingest_time = r.ingest_time AND l.record_id < r.record_id)))
SELECT * FROM p
WHERE overall_score >= 0.7 AND overall_score < 0.85
  AND NOT EXISTS (SELECT 1 FROM review_labels x
                  WHERE least(x.left_record_id, x.right_record_id) = least(p.left_record_id, p.right_record_id)
                    AND greatest(x.left_record_id, x.right_record_id) = greatest(p.left_record_id, p.right_record_id))
"""

MATCH_QUALITY_METRICS = f"""
WITH cur AS ({_CURRENT}),
m AS ({MATCH_SILVER_RECORDS}),
ends AS (SELECT left_record_id AS rid, right_record_id AS other FROM m
         UNION ALL SELECT right_record_id, left_record_id FROM m),
src AS (SELECT record_id, record_source FROM cur),
per AS (SELECT s.record_id, s.record_source,
               bool_or(e.rid IS NOT NULL) AS matched,
               bool_or(o.record_source IS NOT NULL AND o.record_source <> s.record_source) AS cross_source
        FROM src s LEFT JOIN ends e ON e.rid = s.record_id LEFT JOIN src o ON o.record_id = e.other
        GROUP BY s.record_id, s.record_source)
SELECT record_source, count(*) AS n_records, count(*) FILTER (WHERE matched) AS n_matched,
       count(*) FILTER (WHERE cross_source) AS n_cross_source,
       1 - count(*) FILTER (WHERE matched) / count(*) AS unmatched_rate,
       1 - count(*) FILTER (WHERE matched) / count(*) > 0.5 AS over_limit
FROM per GROUP BY record_source
"""

VALIDATE_AND_QUARANTINE_RECORDS = f"""
WITH s AS (SELECT s.*, f.maturity_date AS raw_maturity
           FROM (SELECT * FROM ({_SILVER}) QUALIFY row_number() OVER (PARTITION BY record_id) = 1) s
           JOIN ({_DISTINCT_FEED}) f USING (record_id)),
r AS (SELECT record_id, record_source, list_filter([
        CASE WHEN asset_id IS NULL OR trim(asset_id, ' ') = '' THEN 'missing_asset_id' END,
        CASE WHEN name_norm IS NULL AND isin IS NULL AND cusip IS NULL AND sedol IS NULL
             THEN 'no_name_or_identifier' END,
        CASE WHEN raw_maturity IS NOT NULL AND maturity_date IS NULL THEN 'bad_maturity_date' END,
        CASE WHEN attributes_json IS NOT NULL
              AND NOT (CASE WHEN json_valid(attributes_json) THEN json_type(attributes_json) = 'OBJECT' ELSE false END)
             THEN 'bad_attributes_json' END], lambda x: x IS NOT NULL) AS reasons
      FROM s)
SELECT record_id, record_source, len(reasons) = 0 AS is_valid, reasons FROM r
"""

#: Queries with reference SQL, by query name.
_LOGGED = "SELECT * FROM gold_audit QUALIFY row_number() OVER (PARTITION BY asset_id, record_version) = 1"


def _differs(a: str, b: str) -> str:
    return "(" + " OR ".join(f"{a}.{c} IS DISTINCT FROM {b}.{c}" for c in _CHANGE_FIELDS) + ")"


VERIFY_MERGE_AUDIT = f"""
WITH a AS ({_LOGGED}),
t AS (SELECT a.asset_id, a.record_version, [
        CASE WHEN g.record_version = a.record_version AND {_differs("g", "a.new_values")} THEN 'gold_differs' END,
        CASE WHEN g.asset_id IS NULL OR a.record_version > g.record_version THEN 'not_in_gold' END,
        CASE WHEN a.record_version > 1 AND p.asset_id IS NULL THEN 'gap' END,
        CASE WHEN (p.asset_id IS NOT NULL AND a.old_values IS DISTINCT FROM p.new_values)
               OR (a.record_version = 1 AND a.old_values IS NOT NULL) THEN 'broken_chain' END,
        CASE WHEN a.merge_ts < p.merge_ts THEN 'time_reversed' END] AS found
      FROM a LEFT JOIN golden_assets g ON g.asset_id = a.asset_id
      LEFT JOIN a p ON p.asset_id = a.asset_id AND p.record_version = a.record_version - 1)
SELECT asset_id, record_version, list_filter(found, lambda x: x IS NOT NULL) AS problems FROM t
WHERE len(list_filter(found, lambda x: x IS NOT NULL)) > 0
UNION ALL
SELECT asset_id, record_version, ['unlogged'] FROM golden_assets
WHERE (asset_id, record_version) NOT IN (SELECT (asset_id, record_version) FROM a)
"""

_RESTORE_TO = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"
_KEPT = ["asset_type", "cusip", "sedol", "country_of_issue", "maturity_date", "attributes", "record_source", "provenance"]

RESTORE_GOLD = f"""
WITH a AS ({_LOGGED}),
past AS (SELECT * FROM a WHERE merge_ts <= {_RESTORE_TO}
         QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY record_version DESC) = 1),
s AS (SELECT asset_id, min(merge_ts) AS first_merge, max(record_version) AS last_version FROM a GROUP BY asset_id)
SELECT * FROM golden_assets g
WHERE (asset_id NOT IN (SELECT asset_id FROM a) AND record_create_ts <= {_RESTORE_TO})
   OR EXISTS (SELECT 1 FROM past p WHERE p.asset_id = g.asset_id AND NOT {_differs("g", "p.new_values")})
UNION ALL BY NAME
SELECT p.asset_id, {", ".join(f"p.new_values.{c} AS {c}" for c in _CHANGE_FIELDS)}, {", ".join(f"g.{c}" for c in _KEPT)},
       CASE WHEN g.asset_id IS NULL THEN s.first_merge ELSE g.record_create_ts END AS record_create_ts,
       {NOW} AS record_update_ts, greatest(g.record_version, s.last_version) + 1 AS record_version
FROM past p JOIN s ON s.asset_id = p.asset_id LEFT JOIN golden_assets g ON g.asset_id = p.asset_id
WHERE g.asset_id IS NULL OR {_differs("g", "p.new_values")}
"""

REFERENCE_SQL = {
    "standardize_bronze_to_silver": STANDARDIZE_BRONZE_TO_SILVER,
    "map_asset_types": MAP_ASSET_TYPES,
    "attach_source_priority": ATTACH_SOURCE_PRIORITY,
    "convert_face_value_usd": CONVERT_FACE_VALUE_USD,
    "resolve_issuer_entity_ids": RESOLVE_ISSUER_ENTITY_IDS,
    "issuer_face_value_usd": ISSUER_FACE_VALUE_USD,
    "source_key_collisions": SOURCE_KEY_COLLISIONS,
    "attribute_completeness_by_source": ATTRIBUTE_COMPLETENESS_BY_SOURCE,
    "source_freshness": SOURCE_FRESHNESS,
    "record_change_history": RECORD_CHANGE_HISTORY,
    "build_golden_candidates": BUILD_GOLDEN_CANDIDATES,
    "match_silver_records": MATCH_SILVER_RECORDS,
    "block_size_profile": BLOCK_SIZE_PROFILE,
    "apply_source_cdc": APPLY_SOURCE_CDC,
    "source_state_as_of": SOURCE_STATE_AS_OF,
    "maturity_ladder": MATURITY_LADDER,
    "gold_summary_by_type_country": GOLD_SUMMARY_BY_TYPE_COUNTRY,
    "gold_identifier_index": GOLD_IDENTIFIER_INDEX,
    "cdc_anomaly_report": CDC_ANOMALY_REPORT,
    "normalize_feed_datetimes": NORMALIZE_FEED_DATETIMES,
    "late_arrival_report": LATE_ARRIVAL_REPORT,
    "score_name_similarity": SCORE_NAME_SIMILARITY,
    "match_precision_recall": MATCH_PRECISION_RECALL,
    "steward_review_queue": STEWARD_REVIEW_QUEUE,
    "match_quality_metrics": MATCH_QUALITY_METRICS,
}
