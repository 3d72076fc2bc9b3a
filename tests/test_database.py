"""Tests for recalculations against a relational database.

The database is the Derby bundled with Spark, embedded in the Spark driver process.
"""

import os
import re
import uuid
from dataclasses import replace

import duckdb
import pytest

from tests.support.comparing import rows
from trueup.database.cleanup import build_delete_statements
from trueup.reports.monitoring import drift_metric_history

APPLICATION_SETUP_SQL = """
    CREATE TABLE "Images" ("Id" VARCHAR(500) PRIMARY KEY, "Customer" INT, "Space" INT);
    CREATE TABLE "EntityCounters" (
        "Type" VARCHAR(100), "Scope" VARCHAR(100), "Customer" INT, "Next" BIGINT,
        PRIMARY KEY ("Type", "Scope", "Customer")
    );
    CREATE TABLE "ImageStorage" (
        "Id" VARCHAR(500) PRIMARY KEY, "Customer" INT, "Space" INT,
        "Size" BIGINT, "ThumbnailSize" BIGINT, "AdjunctSize" BIGINT
    );
    CREATE TABLE "Adjuncts" ("AssetId" VARCHAR(500), "Origin" VARCHAR(2100));
    CREATE TABLE "CustomerStorage" (
        "Customer" INT NOT NULL, "Space" INT, "StoragePolicy" VARCHAR(100),
        "NumberOfStoredImages" BIGINT, "TotalSizeOfStoredImages" BIGINT,
        "TotalSizeOfThumbnails" BIGINT, "NumberOfStoredAdjuncts" BIGINT,
        "TotalSizeOfStoredAdjuncts" BIGINT, "LastCalculated" TIMESTAMP
    );
    INSERT INTO "Images" VALUES ('1/1/a', 1, 1), ('1/1/b', 1, 1), ('1/2/c', 1, 2);
    INSERT INTO "EntityCounters" VALUES ('space-images', '1', 1, 7), ('customer-images', '1', 0, 7);
    INSERT INTO "ImageStorage" VALUES ('1/1/a', 1, 1, 10, 1, NULL), ('1/2/c', 1, 2, 30, 3, 5);
    INSERT INTO "Adjuncts" VALUES ('1/2/c', 'https://example.org/c.vtt'), ('1/2/c', NULL);
    INSERT INTO "CustomerStorage" VALUES
        (1, 1, 'large', 7, 70, 0, 0, 0, NULL),
        (1, 9, 'large', 1, 90, 0, 0, 0, NULL),
        (1, NULL, 'large', 8, 160, 0, 0, 0, NULL)
"""

# Simulates the application's writes for a 1000-byte upload to space 1.
UPLOAD_SQL = """
    INSERT INTO "Images" VALUES ('1/1/new', 1, 1);
    INSERT INTO "ImageStorage" VALUES ('1/1/new', 1, 1, 1000, 0, NULL);
    UPDATE "EntityCounters" SET "Next" = "Next" + 1 WHERE "Scope" = '1';
    UPDATE "CustomerStorage"
    SET "NumberOfStoredImages" = "NumberOfStoredImages" + 1,
        "TotalSizeOfStoredImages" = "TotalSizeOfStoredImages" + 1000
    WHERE "Space" = 1 OR "Space" IS NULL
"""

# Three stale counters. A simulated upload then reactivates the last one.
STALE = """
    INSERT INTO "EntityCounters" VALUES
        ('customer-images', '5', 0, 0), ('space-images', '8', 1, 0), ('space-images', '9', 1, 0)
"""
REACTIVATE_COUNTER_SQL = (
    """UPDATE "EntityCounters" SET "Next" = 1 WHERE "Scope" = '9'"""
)

DRIFTED_COUNTS, TRUE_COUNTS = [7, 7], [3, 2, 1]
DRIFTED_BYTES = {None: 160, 1: 70, 9: 90}
TRUE_BYTES = {None: 40, 1: 10, 2: 30, 9: 0}


def run_before_next_call(monkeypatch, module, name, callback):
    """Patch a function to run ``callback`` once, just before its next call."""
    original = getattr(module, name)

    def wrapper(*args, **kwargs):
        monkeypatch.undo()
        callback()
        return original(*args, **kwargs)

    monkeypatch.setattr(module, name, wrapper)


@pytest.fixture
def dialect():
    """Set up the application tables in embedded DuckDB, which supports the PostgreSQL dialect."""
    with duckdb.connect() as connection:
        connection.execute(APPLICATION_SETUP_SQL)
        connection.execute(
            'CREATE UNIQUE INDEX spaces ON "CustomerStorage" ("Customer", "Space")'
        )
        yield connection


def test_delete_statements_run_in_postgresql_dialect(dialect):
    dialect.execute(f"""{STALE};
        CREATE TABLE listed (counter_type, counter_scope, customer_id) AS
            SELECT "Type", "Scope", "Customer" FROM "EntityCounters" WHERE "Next" = 0;
        CREATE TABLE noted AS SELECT '' AS label, 0 AS place, *, 0 AS value FROM listed LIMIT 0;
        {REACTIVATE_COUNTER_SQL}
    """)
    lock_sql, audit_sql, delete_sql = build_delete_statements("listed", "noted")
    dialect.execute(lock_sql).execute(audit_sql, ["run"]).execute(delete_sql)
    assert sorted(dialect.sql("SELECT value FROM noted").fetchall()) == [
        (0,),
        (0,),
        (1,),
    ]
    assert dialect.sql(
        'SELECT min("Next"), count(*) FROM "EntityCounters"'
    ).fetchall() == [(1, 3)]
