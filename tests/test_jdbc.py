"""JDBC source behaviour that needs no database: addressing, quoting and range predicates."""

from __future__ import annotations

import pytest

from sluice.sources.jdbc import JdbcSource, quote_ident, range_predicates
from sluice.sources.tables import MissingSourceTable


def test_read_needs_a_url(spark):
    src = JdbcSource(spark, {"driver": "org.example.NoSuchDriver"})  # made-up driver name for the test
    with pytest.raises(MissingSourceTable):
        src.read("txn_log", None)
    assert src.columns("txn_log", None) is None


def test_mysql_tables_are_fetched_in_steps(spark):
    src = JdbcSource(spark, {"user": "loader", "fetchsize": "500"})
    assert src.options("jdbc:mysql://host/db") == {
        "fetchsize": "500", "preferTimestampNTZ": "true", "useCursorFetch": "true", "user": "loader"}
    assert "useCursorFetch" not in src.options("jdbc:postgresql://host/db")


def test_identifiers_are_quoted():
    assert quote_ident("odd`name") == "`odd``name`"
    assert quote_ident("a b", '"') == '"a b"'


def test_predicates_hold_every_value_once():
    preds = range_predicates("k", [5, 1, 5, 9])
    assert preds == ["`k` < 1 OR `k` IS NULL", "`k` >= 1 AND `k` < 5", "`k` >= 5 AND `k` < 9", "`k` >= 9"]
    assert range_predicates("k", []) == ["1=1"]
    assert range_predicates("d", ["2024-01-01 00:00:00"])[1] == "`d` >= '2024-01-01 00:00:00'"


def test_expression_extract_query():
    import datetime as dt

    from sluice.sources.jdbc import query_for_expressions

    q = query_for_expressions("txn_log", [("txn_id", "txn_id"), ("UPPER(TRIM(currency))", "currency_code")],
                              "created_at", dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 2))
    assert q == ("SELECT txn_id AS `txn_id`, UPPER(TRIM(currency)) AS `currency_code` FROM txn_log "
                 "WHERE `created_at` BETWEEN '2024-06-01 00:00:00' AND '2024-06-02 00:00:00'")
    with pytest.raises(ValueError):
        query_for_expressions("t", [("a", "a")], "c", None, dt.datetime(2024, 6, 2))
