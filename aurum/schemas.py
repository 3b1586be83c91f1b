"""Fixed schemas and column lists shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

#: Business attributes chosen per attribute by survivorship.
SURVIVED_ATTRIBUTES = [
    "name", "legal_name", "isin", "cusip", "sedol", "ticker", "issuer", "currency",
    "maturity_date",
]

#: The business columns of a golden record; those filled count towards a record's completeness.
BUSINESS_COLUMNS = [
    "name", "legal_name", "asset_type", "isin", "cusip", "sedol", "ticker", "issuer",
    "country_of_issue", "currency", "maturity_date",
]

#: Raw feed columns compared between deliveries of one source key.
RAW_BUSINESS_COLUMNS = [
    "name", "legal_name", "asset_type", "isin", "cusip", "sedol", "ticker", "issuer",
    "issuer_lei", "country_of_issue", "currency", "maturity_date", "face_value",
    "attributes_json",
]

#: Bronze columns in their stored order.
BRONZE_COLUMNS = ["record_id", "record_source", "asset_id"] + RAW_BUSINESS_COLUMNS + [
    "extracted_at", "ingest_time", "source_file",
]

#: Silver columns in their stored order.
SILVER_COLUMNS = [
    "record_id", "record_source", "asset_id", "name", "name_norm", "legal_name",
    "asset_type", "isin", "cusip", "sedol", "ticker", "issuer", "issuer_lei",
    "country_of_issue", "currency", "maturity_date", "face_value", "attributes_json",
    "extracted_at", "ingest_time", "source_file", "standardized_ts",
]

PROVENANCE_TYPE = T.StructType([
    T.StructField("last_sources", T.ArrayType(T.StringType())),
    T.StructField("last_match_ts", T.TimestampType()),
])

#: The 19-column gold table.
GOLD_SCHEMA = T.StructType([
    T.StructField("asset_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("legal_name", T.StringType()),
    T.StructField("asset_type", T.StringType()),
    T.StructField("isin", T.StringType()),
    T.StructField("cusip", T.StringType()),
    T.StructField("sedol", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("issuer", T.StringType()),
    T.StructField("country_of_issue", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("maturity_date", T.DateType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("record_source", T.StringType()),
    T.StructField("record_create_ts", T.TimestampType()),
    T.StructField("record_update_ts", T.TimestampType()),
    T.StructField("record_version", T.LongType()),
    T.StructField("match_confidence", T.DoubleType()),
    T.StructField("provenance", PROVENANCE_TYPE),
])

GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]

#: Business values kept in each merge audit row.
AUDIT_VALUE_FIELDS = [
    "name", "legal_name", "isin", "ticker", "issuer", "currency", "record_version",
    "match_confidence",
]

#: Value columns of a custody change event.
CDC_VALUE_COLUMNS = ["name", "isin", "ticker", "currency", "face_value", "attributes_json"]
