"""Tests for the SQL database tables, run against an embedded Derby database."""

import pytest
from candlemill.sources.database import SETTINGS_PREFIX, Database, DatabaseTable
from tests.comparing import assert_same_rows
from tests.failures import dying_after
from tests.samples import to_arrow_table, timestamp_at, make_df, make_bars_from_closes


@pytest.fixture
def database(spark):
    database = Database.in_process(spark)
    database.raw.create()
    return database


def test_repeated_task_commit_does_not_duplicate_rows(spark, database, monkeypatch):
    stage = DatabaseTable._stage
    monkeypatch.setattr(
        DatabaseTable, "_stage", lambda *args: stage(*args) and stage(*args)
    )
    rows = make_bars_from_closes([1, 2]) * 2
    database.raw.append(make_df(spark, rows))
    assert_same_rows(database.raw.read(), to_arrow_table(rows))


@pytest.mark.parametrize("last_step", ["_stage", "_publish"])
def test_retrying_interrupted_load_writes_rows_exactly_once(spark, database, last_step):
    df = make_df(spark, make_bars_from_closes([1, 2]))
    with dying_after(DatabaseTable, last_step):
        database.raw.append(df, "load-1")
    database.raw.append(df, "load-1")
    assert database.raw.read().count() == 2


def test_failed_write_raises_and_commits_no_rows(spark, database):
    df = make_df(
        spark, make_bars_from_closes([1]) + make_bars_from_closes([2], "x" * 60)
    )
    with pytest.raises(Exception, match="truncation"):
        database.raw.append(df)
    assert database.raw.read().isEmpty()


def test_connection_settings_are_read_from_session_config(spark, database, configure):
    # These are dummy credentials.
    settings = {"url": database.url, "user": "someone", "password": "not-a-secret"}
    configure({SETTINGS_PREFIX + name: value for name, value in settings.items()})
    configured_db = Database.of_session(spark)
    configured_db.calc.create()
    assert configured_db.indexed and configured_db.calc.read().isEmpty()
    assert "not-a-secret" not in repr(configured_db)
