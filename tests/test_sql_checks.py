"""Jobs equal the DuckDB SQL that states their result, on whole test tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from tests.conftest import data_folder
from vitae.operators import flatten as fl
from vitae.operators import sync as sy
from vitae.plans import jobs

TABLES = ["profile_source", "profile_changes", "profile_files", "relabel_requests", "search_requests", "backup_catalog"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Decimal):
        return value.quantize(Decimal("0.01"))
    if isinstance(value, list):
        return tuple(norm(v) for v in value)
    return value


def test_recent_update_stats_sql_counts_updates_in_the_window(spark):
    """With the window moved to cover the whole log, the SQL and the job agree on real rows."""
    folder = data_folder("sf0.01")
    wide = sy.RECENT_UPDATE_STATS_SQL.replace("INTERVAL 1 HOUR", "INTERVAL 3 YEAR")
    _, rows = duck(folder, fl.flat_sql(wide, changes=True))
    from vitae.operators import reports

    stats = reports.recent_update_stats(
        jobs.apply_change_batch_job(spark, folder), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), dt.timedelta(days=3 * 365 + 1)
    ).first()
    assert rows[0][1] == stats["profiles_updated_last_hour"] > 0
    assert abs(rows[0][2] - stats["avg_processing_time_seconds"]) < 1e-6


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_sync_outcomes_equal_sql(spark, folder_name):
    folder = data_folder(folder_name)
    _, rows = duck(folder, fl.flat_sql(sy.SYNC_OUTCOMES_SQL, changes=True))
    got = jobs.sync_outcomes_job(spark, folder).select("seq", "op", "original_id", "outcome").collect()
    assert Counter(map(tuple, got)) == Counter(rows)
