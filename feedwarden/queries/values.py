"""Type conversion queries: the typed tables, the fixes applied, and how each raw value was parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.contracts import FEEDS, LOANS, RETAIL, Contract
from feedwarden.functions.parsing import strip_float_suffix
from feedwarden.operators import conform
from feedwarden.operators.cells import cells
from feedwarden.operators.history import RELEASE_COLUMN
from feedwarden.operators.matching import SIDES, union_releases
from feedwarden.operators.ordering import add_row_numbers
from feedwarden.operators.routing import drop_pii
from feedwarden.queries import inputs
from feedwarden.queries import sql_parts as sql


def _conform_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    return union_releases(
        *inputs.read_typed_pair(spark, folder, feed),
        ["row_id", *FEEDS[feed].public_columns],
    )


def conform_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Conform both source loan formats to one typed schema, excluding PII columns."""
    return _conform_feed(spark, folder, "loans")


CONFORM_LOANS_SQL = sql.each_side(lambda side: sql.typed(LOANS, f"loans_{side}"))


def conform_retail(spark: SparkSession, folder: str) -> DataFrame:
    """Conform both retail exports to one typed schema."""
    return _conform_feed(spark, folder, "retail")


CONFORM_RETAIL_SQL = sql.each_side(lambda side: sql.typed(RETAIL, f"retail_{side}"))


def shareable_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed loan release history without PII columns."""
    return drop_pii(inputs.read_typed_history(spark, folder), LOANS)


SHAREABLE_HISTORY_SQL = (
    f"SELECT * FROM {sql.typed(LOANS, 'loan_history', ['row_id', RELEASE_COLUMN])}"
)


def raw_loans_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Union both raw loan releases by column name, keeping columns that exist in only one of them."""
    release_dfs = (
        inputs.table(spark, folder, f"loans_{side}").withColumn(
            "release_name", F.lit(side)
        )
        for side in SIDES
    )
    return conform.union_by_name(release_dfs).drop(
        *(field.header for field in LOANS.fields if field.pii)
    )


RAW_LOANS_BY_NAME_SQL = """
    SELECT * EXCLUDE (borrname, borrstreet) FROM (
        SELECT *, 'previous' AS release_name FROM loans_previous
        UNION ALL BY NAME
        SELECT *, 'current' AS release_name FROM loans_current)"""


def gapless_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Number the history rows within each release in load order, starting at 1."""
    return add_row_numbers(
        inputs.read_raw_history(spark, folder).select(RELEASE_COLUMN, "row_id"),
        ["row_id"],
        "row_no",
        [RELEASE_COLUMN],
    )


GAPLESS_ROW_IDS_SQL = """
    SELECT row_number() OVER (PARTITION BY release_no ORDER BY row_id) AS row_no, release_no, row_id
    FROM loan_history"""


def count_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Count fixes and unparseable values per release and column, so that nothing is coerced silently."""
    return conform.count_fixes(
        inputs.read_raw_history(spark, folder), LOANS, [RELEASE_COLUMN]
    )


COUNT_FIXES_SQL = sql.fix_counts(LOANS, "loan_history", [RELEASE_COLUMN])


def count_unparseable(spark: SparkSession, folder: str) -> DataFrame:
    """Count the non-blank values that failed to parse, per release and column."""
    return conform.count_unparseable(
        inputs.read_raw_history(spark, folder), LOANS, [RELEASE_COLUMN]
    )


COUNT_UNPARSEABLE_SQL = f"SELECT release_no, column_name, n FROM ({COUNT_FIXES_SQL}) WHERE kind = 'unparseable'"


def unparseable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw values that failed to parse, to report to the publisher or add to the contract."""
    return inputs.union_feeds(
        spark,
        lambda feed, contract: conform.find_unparseable_values(
            inputs.read_raw(spark, folder, feed), contract
        ),
    )


def _unparseable_values_sql(feed: str, contract: Contract) -> str:
    return sql.union(f"""
        SELECT '{field.name}' AS column_name, trim({field.header}, ' ') AS raw_value, count(*) AS n,
            min(row_id) AS first_row_id
        FROM {feed}_current WHERE raw_value <> '' AND {sql.parse_column(field.header, field.type, contract)} IS NULL
        GROUP BY 2""" for field in contract.fields_of_type(*conform.PARSED_TYPES))


UNPARSEABLE_VALUES_SQL = sql.each_feed(_unparseable_values_sql)


def _profile_parsed_values(
    spark: SparkSession, folder: str, declared_type: str
) -> DataFrame:
    """Return each distinct raw value in the loan history columns of one type, with its parsed value and row count."""
    raw_columns = {
        field.name: F.col(field.header) for field in LOANS.fields_of_type(declared_type)
    }
    value_counts_df = (
        cells(inputs.read_raw_history(spark, folder), raw_columns)
        .groupBy("column_name", "value")
        .count()
    )
    parsed_value = conform.parse_typed_value(
        F.col("value"), declared_type, LOANS.spellings
    )
    return value_counts_df.select("column_name", "value", parsed_value, "count").toDF(
        "column_name", "published", "typed", "n"
    )


def _parsed_values_sql(declared_type: str) -> str:
    value_counts_sql = sql.union(
        f"SELECT '{field.name}' AS column_name, {field.header} AS published, count(*) AS n FROM loan_history GROUP BY 2"
        for field in LOANS.fields_of_type(declared_type)
    )
    return f"""
        SELECT column_name, published, {sql.parse_column("published", declared_type, LOANS)} AS typed, n
        FROM ({value_counts_sql})"""


def parsed_text_values(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw value in the string columns to its trimmed value."""
    return _profile_parsed_values(spark, folder, "string")


def parsed_date_values(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw value in the date columns to its parsed date."""
    return _profile_parsed_values(spark, folder, "date")


def parsed_number_values(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw value in the number columns to its parsed number."""
    return _profile_parsed_values(spark, folder, "number")


def parsed_integer_values(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw value in the integer columns to its parsed integer."""
    return _profile_parsed_values(spark, folder, "integer")


def parsed_boolean_values(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw value in the boolean columns to true, false or null."""
    return _profile_parsed_values(spark, folder, "boolean")


def parsed_zip_values(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw ZIP code to its padded or truncated value."""
    return _profile_parsed_values(spark, folder, "zip")


def parsed_status_values(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw status to its normalized code."""
    return _profile_parsed_values(spark, folder, "status")


TEXT_READINGS_SQL = _parsed_values_sql("string")
DATE_READINGS_SQL = _parsed_values_sql("date")
NUMBER_READINGS_SQL = _parsed_values_sql("number")
INTEGER_READINGS_SQL = _parsed_values_sql("integer")
BOOLEAN_READINGS_SQL = _parsed_values_sql("boolean")
ZIP_READINGS_SQL = _parsed_values_sql("zip")
STATUS_READINGS_SQL = _parsed_values_sql("status")


def customer_id_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Count, for each customer in the current export, the lines whose customer ID was stored as a decimal."""
    raw_customer_id = F.col("customer_id")
    by_customer = inputs.read_raw(spark, folder, "retail").groupBy(
        strip_float_suffix(raw_customer_id).alias("customer")
    )
    repaired_count = F.count_if(raw_customer_id != strip_float_suffix(raw_customer_id))
    return by_customer.agg(
        F.count("*").alias("line_count"), repaired_count.alias("repaired")
    )


CUSTOMER_ID_REPAIRS_SQL = """
    SELECT if(ends_with(customer_id, '.0'), customer_id[:-3], customer_id) AS customer, count(*) AS line_count,
        count(*) FILTER (ends_with(customer_id, '.0')) AS repaired
    FROM retail_current GROUP BY 1"""
