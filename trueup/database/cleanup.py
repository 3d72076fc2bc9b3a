"""Delete stale counters from a database that the application is concurrently updating."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trueup.database.connection import Database
from trueup.database.corrections import load_table, same_key, text_type
from trueup.database.snapshots import slices
from trueup.database.tables import ENTITY_COUNTERS, quote
from trueup.plans.counters import COUNTER_KEY

DELETIONS_TABLE = "trueup_deletions"


def build_delete_statements(
    candidates_table: str, audit_table: str
) -> tuple[str, str, str]:
    """Build SQL to lock candidates, record their values under a label and delete those at zero."""
    table = ENTITY_COUNTERS.quoted
    value_col = ENTITY_COUNTERS.column("next_value")
    join_condition = same_key(ENTITY_COUNTERS, COUNTER_KEY)
    is_candidate = (
        f"EXISTS (SELECT 1 FROM {candidates_table} fix WHERE {join_condition})"
    )
    key_cols = ", ".join(f"fix.{quote(key)}" for key in COUNTER_KEY)
    return (
        f"UPDATE {table} t SET {value_col} = {value_col} WHERE {is_candidate}",
        f"""
            INSERT INTO {audit_table}
            SELECT CAST(? AS VARCHAR(1000)), ROW_NUMBER() OVER (), {key_cols}, t.{value_col}
            FROM {candidates_table} fix LEFT JOIN {table} t ON {join_condition}
        """,
        f"DELETE FROM {table} t WHERE t.{value_col} = 0 AND {is_candidate}",
    )


def delete_zero_counters(
    database: Database, candidates_df: DataFrame, label: str
) -> DataFrame:
    """Atomically delete the candidate counters that are still zero. Idempotent per ``label``.

    Returns every candidate with its ``current_value`` at deletion time. The same transaction
    records these in an audit table, so a retry after a failure can still report what was deleted.
    """
    audit_table = database.work_table(DELETIONS_TABLE)
    text_sql_type = text_type(database)
    count_sql = f'SELECT count(*) FROM {audit_table} WHERE "label" = ?'
    with database.transaction() as transaction:
        if not transaction.has_table(DELETIONS_TABLE):
            transaction.execute(f"""
                CREATE TABLE {audit_table} (
                    "label" VARCHAR(1000) NOT NULL,
                    "place" BIGINT NOT NULL,
                    "counter_type" {text_sql_type},
                    "counter_scope" {text_sql_type},
                    "customer_id" BIGINT,
                    "current_value" BIGINT,
                    PRIMARY KEY ("label", "place")
                )
            """)
        audit_count = transaction.value(count_sql, label)
    if not audit_count:
        with database.temporary_table() as staging_table:
            load_table(database, staging_table, candidates_df.select(*COUNTER_KEY))
            lock_sql, audit_sql, delete_sql = build_delete_statements(
                database.work_table(staging_table), audit_table
            )
            with database.transaction() as transaction:
                transaction.execute(lock_sql)
                transaction.execute(audit_sql, label)
                transaction.execute(delete_sql)
                audit_count = transaction.value(count_sql, label)
    audit_df = database.spark.read.jdbc(
        database.url,
        audit_table,
        predicates=slices('"place"', audit_count, database.connections),
        properties=dict(database.properties),
    )
    return audit_df.filter(F.col("label") == label).select(
        *COUNTER_KEY, "current_value"
    )
