"""Named queries that move tables: user exports and catalog tables, staff join, SQL views, load checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmatch.config import cut_lineage, unique_name, work_folder
from salesmatch.plans.users import create_and_append_users, export_partitioned, migrate_users
from salesmatch.sources.catalog import show_properties
from salesmatch.sources.tables import read_table, row_count_and_columns
from salesmatch.sources.writers import write_csv

# ---------------------------------------------------------------- DuckDB statements

USERS_FROM_PARTITION_FOLDERS_SQL = """
SELECT id, name, email, nullif(category, '') AS category, nullif(section, '') AS section FROM user_accounts
"""
USERS_AS_APPENDED_SQL = "SELECT id, name, email, category, section FROM user_accounts"
STAFF_WITH_DEPARTMENTS_SQL = """
SELECT a.name, a.staff_id, a.age, d.department
FROM staff_ages a JOIN staff_departments d ON a.name = d.name
"""
PEOPLE_NAMES_AND_AGES_SQL = "SELECT name, age FROM staff_ages"
CONSUMER_ROW_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count, ['id', 'phone_number', 'name', 'address', 'email'] AS columns
FROM consumer_records
"""

# ---------------------------------------------------------------- queries

MIGRATED_USERS_TABLE = "user_migrated"


def user_partitioned_export(spark: SparkSession, folder: str) -> DataFrame:
    """User accounts written as Parquet partitioned by category and section, read back."""
    return export_partitioned(read_table(spark, folder, "user_accounts"), work_folder(spark, "user_parquet"))


def _migrate(spark: SparkSession, folder: str, table: str) -> DataFrame:
    root = work_folder(spark, "user_migration")
    return migrate_users(
        spark, read_table(spark, folder, "user_accounts"), table,
        source_path=f"{root}/data", metadata_path=f"{root}/metadata",
    )


def user_table_migration(spark: SparkSession, folder: str) -> DataFrame:
    """User files adopted into a new partitioned catalog table (created or replaced) without being rewritten."""
    return _migrate(spark, folder, MIGRATED_USERS_TABLE)


def user_table_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Properties of a freshly migrated users table, with its two path properties."""
    table = unique_name("user_migrated")
    _migrate(spark, folder, table)
    return show_properties(spark, table)


def user_catalog_append(spark: SparkSession, folder: str) -> DataFrame:
    """A new users table, created empty, given path properties and appended to by column name."""
    root = work_folder(spark, "user_catalog")
    users = read_table(spark, folder, "user_accounts")
    reordered = users.select("email", "section", "id", "category", "name")
    return create_and_append_users(
        spark, reordered, unique_name("users"), location=f"{root}/table",
        metadata_path=f"{root}/metadata", data_path=f"{root}/data",
    )


def staff_join_export(spark: SparkSession, folder: str) -> DataFrame:
    """Staff ages joined to departments on the exact name, written as headed CSV."""
    ages = read_table(spark, folder, "staff_ages")
    departments = read_table(spark, folder, "staff_departments")
    joined = cut_lineage(ages.join(departments, "name", "inner").select("name", "staff_id", "age", "department"), "staff_with_departments")
    write_csv(joined, work_folder(spark, "staff_departments_joined"))
    return joined


def people_sql_view(spark: SparkSession, folder: str) -> DataFrame:
    """Staff ages registered as the view ``people`` and queried in SQL."""
    read_table(spark, folder, "staff_ages").createOrReplaceTempView("people")
    return spark.sql("SELECT name, age FROM people")


def table_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and column names of the consumer feed, as a load check."""
    return row_count_and_columns(read_table(spark, folder, "consumer_records"))
