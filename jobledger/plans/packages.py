"""Package jobs: payload parsing, package states and paging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobledger.operators import packages as PK
from jobledger.plans.views import CURRENT_STATE_CTE
from jobledger.sources.ledger import read_ledger, read_table


def parse_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Every payload's JSON as typed columns with the append flag."""
    return PK.parse_payloads(read_table(spark, base, "payloads"))


PARSE_PAYLOADS_SQL = """
SELECT id, kind,
  coalesce(package_id, TRY_CAST(json_extract(payload, '$.packageId') AS BIGINT)) AS package_id,
  TRY_CAST(json_extract(payload, '$.datasetId') AS BIGINT) AS dataset_id,
  TRY_CAST(json_extract(payload, '$.userId') AS BIGINT) AS user_id,
  json_extract_string(payload, '$.encryptionKey') AS encryption_key,
  CASE WHEN json_type(payload, '$.files') = 'ARRAY' THEN json_extract_string(payload, '$.files[*]') END AS files,
  TRY_CAST(json_extract(payload, '$.size') AS BIGINT) AS size,
  json_extract_string(payload, '$.assetDirectory') AS asset_directory,
  json_extract_string(payload, '$.fileType') AS file_type,
  json_extract_string(payload, '$.packageType') AS package_type,
  TRY_CAST(json_extract(payload, '$.sourcePackageId') AS BIGINT) AS source_package_id,
  json_extract_string(payload, '$.sourcePackageType') AS source_package_type,
  coalesce(json_type(payload, '$.channels') = 'ARRAY', false) AS is_append,
  CASE WHEN json_type(payload, '$.channels') = 'ARRAY' THEN json_array_length(payload, '$.channels') END
    AS n_channels
FROM payloads
"""


def package_id_drift(spark: SparkSession, base: str) -> DataFrame:
    """Payloads whose stored package column disagrees with their JSON packageId."""
    return PK.package_id_drift(read_table(spark, base, "payloads"))


PACKAGE_ID_DRIFT_SQL = """
SELECT * FROM (SELECT id, kind, package_id, TRY_CAST(json_extract(payload, '$.packageId') AS BIGINT) AS json_package_id
               FROM payloads) WHERE package_id IS DISTINCT FROM json_package_id
"""


def package_states(spark: SparkSession, base: str) -> DataFrame:
    """Inferred state of every package from its latest non-append job."""
    ledger = read_ledger(spark, base, validate=False)
    return PK.package_states(ledger["jobs"], ledger["job_state"], ledger["payloads"])


PACKAGE_STATES_SQL = "WITH " + CURRENT_STATE_CTE + """,
arr AS (SELECT job_id, max(created_at) AS last_arrival FROM job_state GROUP BY job_id),
cand AS (
  SELECT j.organization_id, TRY_CAST(json_extract(p.payload, '$.datasetId') AS BIGINT) AS dataset_id, p.package_id,
         j.id AS job_id, a.last_arrival, c.state
  FROM jobs j JOIN payloads p ON p.id = j.payload_id JOIN arr a ON a.job_id = j.id JOIN cur c ON c.job_id = j.id
  WHERE p.package_id IS NOT NULL
    AND (json_extract(p.payload, '$.channels') IS NULL OR json_type(p.payload, '$.channels') = 'NULL'))
SELECT organization_id, dataset_id, package_id, job_id, state,
  CASE WHEN state = 'NOT_PROCESSING' THEN 'UPLOADED' WHEN state = 'SUCCEEDED' THEN 'READY'
       WHEN state IN ('FAILED', 'LOST') THEN 'PROCESSING_FAILED' ELSE 'UNAVAILABLE' END AS package_state
FROM (SELECT *, row_number() OVER (PARTITION BY organization_id, dataset_id, package_id
                                   ORDER BY last_arrival DESC, job_id DESC) AS rn FROM cand) WHERE rn = 1
"""


def page_jobs(spark: SparkSession, base: str, package_id: int = 500, size: int = 25) -> DataFrame:
    """First keyset page of one package's jobs, with the cursor of the next page."""
    ledger = read_ledger(spark, base, validate=False)
    return PK.page_jobs(ledger["jobs"], ledger["job_state"], ledger["payloads"], package_id, size)


PACKAGE_JOBS_CTE = CURRENT_STATE_CTE + """,
pj AS (
  SELECT j.id, j.organization_id, j.user_id, j.payload_id, c.state, j.created_at, epoch_ms(j.created_at) AS ms,
         p.package_id
  FROM jobs j JOIN cur c ON c.job_id = j.id JOIN payloads p ON p.id = j.payload_id
  WHERE p.package_id IS NOT NULL)
"""

PAGE_JOBS_SQL = "WITH " + PACKAGE_JOBS_CTE + """,
r AS (SELECT *, row_number() OVER (ORDER BY ms, id) AS position FROM pj WHERE package_id = 500)
SELECT position, id, organization_id, user_id, payload_id, state, created_at,
  (SELECT to_base64(encode('job:' || r2.id || ':' || r2.ms)) FROM r r2 WHERE r2.position = 26) AS next_cursor
FROM r WHERE position <= 25
"""


def package_job_pages(spark: SparkSession, base: str, size: int = 100) -> DataFrame:
    """Every job of every package with its page and the cursor that opens the page."""
    ledger = read_ledger(spark, base, validate=False)
    return PK.package_job_pages(ledger["jobs"], ledger["job_state"], ledger["payloads"], size)


PACKAGE_JOB_PAGES_SQL = "WITH " + PACKAGE_JOBS_CTE + """,
r AS (SELECT package_id, id AS job_id, ms, row_number() OVER (PARTITION BY package_id ORDER BY ms, id) AS rank FROM pj),
pg AS (SELECT *, (rank - 1) // 100 + 1 AS page FROM r)
SELECT package_id, job_id, rank, page,
  CASE WHEN page = 1 THEN NULL ELSE
    first_value(to_base64(encode('job:' || job_id || ':' || ms))) OVER (PARTITION BY package_id, page ORDER BY rank)
  END AS page_cursor
FROM pg
"""
