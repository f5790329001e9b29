"""Queries that validate the checksums, headers and lines of delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.contracts import FEEDS, Contract
from feedwarden.operators import layout, redeliveries
from feedwarden.queries import inputs
from feedwarden.queries import sql_parts as sql
from feedwarden.sources import manifest
from feedwarden.sources.archive import with_header_line
from feedwarden.sources.csv_release import read_release
from feedwarden.sources.workspace import stage


def _files(
    spark: SparkSession, folder: str, feed: str | None = None, *tags: str
) -> DataFrame:
    return with_header_line(inputs.read_archive(spark, folder, feed, tags))


def verify_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Verify landed files against the manifest checksums, marking each as ok, changed, missing or unlisted."""
    manifest_df = inputs.table(spark, folder, "feed_manifest")
    with inputs.landed(inputs.read_archive(spark, folder)) as landing:
        return stage(
            manifest.verify_manifest(spark, landing.pattern(), manifest_df),
            "verified-files",
        )


VERIFY_MANIFEST_SQL = """
    SELECT file_name, m.sha256 AS expected_sha256, sha256(content) AS actual_sha256, strlen(content) AS size_bytes,
        CASE WHEN content IS NULL THEN 'missing' WHEN m.sha256 IS NULL THEN 'unlisted'
            WHEN m.sha256 = sha256(content) THEN 'ok' ELSE 'changed' END AS status
    FROM feed_manifest m FULL JOIN feed_files USING (file_name)"""


def _read_deliveries(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    columns = [field.header for field in FEEDS[feed].public_fields]
    with inputs.landed(inputs.read_archive(spark, folder, feed)) as landing:
        return read_release(
            spark, landing.pattern(feed), columns, folder_as="release_tag"
        )


def read_loan_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all loan deliveries as strings, aligning columns by header name, with stable row IDs per delivery."""
    return _read_deliveries(spark, folder, "loans")


READ_LOAN_FILES_SQL = (
    f"WITH {sql.CSV_FILES} SELECT * FROM {sql.delivered_rows('loans')}"
)


def read_retail_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all retail deliveries as strings, aligning columns by header name, with stable row IDs per delivery."""
    return _read_deliveries(spark, folder, "retail")


READ_RETAIL_FILES_SQL = (
    f"WITH {sql.CSV_FILES} SELECT * FROM {sql.delivered_rows('retail')}"
)


def header_styles(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each file's header quoting and casing, an early indicator of upstream format changes."""
    return layout.detect_header_styles(
        _files(spark, folder), keep=["file_name", "feed", "release_tag"]
    )


_CASING_SQL = "if(lower(split_part(header_line, ',', 1)) = split_part(header_line, ',', 1), 'lowercase', 'CamelCase')"

HEADER_STYLES_SQL = f"""
    WITH {sql.CSV_FILES}
    SELECT file_name, feed, release_tag, header_line LIKE '"%' AS quoted, {_CASING_SQL} AS casing FROM files"""


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Map each file's headers to their normalized names and contract columns."""
    headers_df = inputs.union_feeds(
        spark,
        lambda feed, contract: layout.normalize_headers(
            _files(spark, folder, feed), contract
        ),
    )
    return headers_df.drop("feed")


def _declared_columns_sql(contract: Contract) -> str:
    rows = (
        f"('{field.name}', '{field.header}', {field.required})"
        for field in contract.fields
    )
    return (
        f"(SELECT * FROM (VALUES {sql.listed(rows)}) AS t(column_name, name, required))"
    )


def _header_fields_sql(feed: str, contract: Contract) -> str:
    return f"""
        SELECT file_name, CAST(field_no AS INTEGER) AS field_no, header,
            if(name IN ('program', 'order', 'select', 'from', 'group'), '_' || name, name) AS normalized,
            if(field_no = min(field_no) OVER (PARTITION BY file_name, name), column_name, NULL) AS column_name
        FROM (
            SELECT file_name, generate_subscripts(names, 1) AS field_no, unnest(headers) AS header,
                unnest(names) AS name
            FROM files WHERE feed = '{feed}')
        LEFT JOIN {_declared_columns_sql(contract)} USING (name)"""


NORMALIZE_HEADERS_SQL = f"WITH {sql.CSV_FILES} SELECT * EXCLUDE (feed) FROM ({sql.each_feed(_header_fields_sql)})"


def check_release_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each delivery's headers against its contract, reporting present, missing and unexpected columns."""
    return inputs.union_feeds(
        spark,
        lambda feed, contract: layout.check_schema(
            _files(spark, folder, feed), contract, ["release_tag"]
        ),
    )


def _schema_check_sql(feed: str, contract: Contract, group_col: str) -> str:
    return f"""
        WITH own AS (SELECT * FROM files WHERE feed = '{feed}'),
        sought AS (
            SELECT DISTINCT {group_col}, d.* FROM own, {_declared_columns_sql(contract)} d
            UNION ALL
            SELECT DISTINCT {group_col}, name, name, NULL FROM (SELECT {group_col}, unnest(names) AS name FROM own)
            WHERE name <> '' AND name NOT IN (SELECT name FROM {_declared_columns_sql(contract)}))
        SELECT {group_col}, column_name,
            CASE WHEN required IS NULL THEN 'unexpected' WHEN bool_or(list_contains(names, name)) THEN 'present'
                WHEN required THEN 'missing_required' ELSE 'missing_optional' END AS status,
            count(*) FILTER (list_contains(names, name)) AS files_with,
            count(*) FILTER (NOT list_contains(names, name)) AS files_without
        FROM sought JOIN own USING ({group_col}) GROUP BY {group_col}, column_name, required"""


CHECK_RELEASE_SCHEMA_SQL = f"""
    WITH {sql.CSV_FILES} {sql.each_feed(lambda feed, contract: _schema_check_sql(feed, contract, "release_tag"))}"""


def file_schema_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing and unexpected columns per file, which a delivery-level check can mask."""
    checks_df = inputs.union_feeds(
        spark,
        lambda feed, contract: layout.check_schema(
            _files(spark, folder, feed), contract, ["file_name"]
        ),
    )
    return checks_df.filter(F.col("status") != "present").select(
        "feed", "file_name", "column_name", "status"
    )


FILE_SCHEMA_FAULTS_SQL = f"""
    WITH {sql.CSV_FILES}
    SELECT feed, file_name, column_name, status
    FROM ({sql.each_feed(lambda feed, contract: _schema_check_sql(feed, contract, "file_name"))})
    WHERE status <> 'present'"""


def release_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the file count, row count and as-of date of each delivery."""
    return inputs.union_feeds(
        spark,
        lambda feed, contract: layout.summarize_deliveries(
            _files(spark, folder, feed), contract, ["release_tag"]
        ),
    )


def _delivery_summary_sql(feed: str, contract: Contract) -> str:
    return f"""
        SELECT release_tag, file_count, count(row_id) AS row_count, max({contract.as_of}) AS as_of
        FROM (SELECT release_tag, count(*) AS file_count FROM files WHERE feed = '{feed}' GROUP BY 1)
        LEFT JOIN {sql.typed(contract, sql.delivered_rows(feed), ["release_tag", "row_id"])} USING (release_tag)
        GROUP BY 1, 2"""


RELEASE_SUMMARY_SQL = f"WITH {sql.CSV_FILES} {sql.each_feed(_delivery_summary_sql)}"


def ragged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines with too few or too many fields, so that rows are not silently padded or truncated."""
    return layout.ragged_lines(_files(spark, folder))


RAGGED_LINES_SQL = f"""
    WITH {sql.CSV_FILES}
    SELECT file_name, line_no, CAST(greatest(len(headers), 1) AS INTEGER) AS expected_fields,
        CAST(len(fields) AS INTEGER) AS found_fields
    FROM lines JOIN files USING (file_name) WHERE expected_fields <> found_fields"""


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare header styles, unexpected columns and missing columns between each feed's two full deliveries."""

    def compute_feed_drift(feed: str, contract: Contract) -> DataFrame:
        previous_df, current_df = (
            _files(spark, folder, feed, tag) for tag in inputs.FULL_DELIVERIES[feed]
        )
        return layout.schema_drift(previous_df, current_df, contract)

    return inputs.union_feeds(spark, compute_feed_drift)


def _schema_drift_sql(feed: str, contract: Contract) -> str:
    previous_tag, current_tag = inputs.FULL_DELIVERIES[feed]
    return f"""
        WITH own AS (SELECT * FROM files WHERE feed = '{feed}' AND release_tag IN ('{previous_tag}', '{current_tag}'))
        SELECT item, detail, count(*) FILTER (release_tag = '{previous_tag}') AS files_previous,
            count(*) FILTER (release_tag = '{current_tag}') AS files_current
        FROM (
            SELECT file_name, release_tag, 'header_style' AS item,
                if(header_line LIKE '"%', 'quoted, ', 'unquoted, ') || {_CASING_SQL} AS detail FROM own
            UNION
            SELECT file_name, release_tag, 'missing', column_name FROM own, {_declared_columns_sql(contract)}
            WHERE NOT list_contains(names, name)
            UNION
            SELECT * FROM (SELECT file_name, release_tag, 'unexpected', unnest(names) AS name FROM own)
            WHERE name <> '' AND name NOT IN (SELECT name FROM {_declared_columns_sql(contract)}))
        GROUP BY 1, 2"""


SCHEMA_DRIFT_SQL = f"WITH {sql.CSV_FILES} {sql.each_feed(_schema_drift_sql)}"


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find inbox files already delivered under another name, with the number of rows each would duplicate."""
    return redeliveries.find_redelivered_files(
        inputs.table(spark, folder, "inbox_files")
    )
