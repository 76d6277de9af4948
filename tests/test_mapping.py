"""Field mappings: one-step renames, swaps, awkward names and rejected mappings."""

from __future__ import annotations

import pytest

from sluice.operators.mapping import MappingError, project_mapped, rename_mapped, resolve_mapping


@pytest.fixture()
def df(spark):
    return spark.createDataFrame([(1, "a", "x", 1.5), (2, None, "y", None)],
                                 "id bigint, status string, channel string, `odd.name with space` double")


def test_swap_comes_out_right(df):
    out = rename_mapped(df, [("id", "id"), ("status", "channel"), ("channel", "status")])
    assert out.columns == ["id", "channel", "status"]
    assert [tuple(r) for r in out.orderBy("id").collect()] == [(1, "a", "x"), (2, None, "y")]


def test_chain_of_names(df):
    out = rename_mapped(df, [("id", "status"), ("status", "channel"), ("channel", "id")])
    assert [tuple(r) for r in out.orderBy("status").collect()] == [(1, "a", "x"), (2, None, "y")]


def test_case_and_space_insensitive_sources(df):
    out = rename_mapped(df, [(" ID ", "key"), ("Status", "state")])
    assert out.columns == ["key", "state"]


def test_awkward_identifier_is_a_name(df):
    out = rename_mapped(df, [("odd.name with space", "v")])
    assert sorted((r.v for r in out.collect()), key=lambda v: (v is None, v)) == [1.5, None]


def test_duplicate_target_rejected(df):
    with pytest.raises(MappingError):
        resolve_mapping(df.columns, [("id", "x"), ("status", "x")])


def test_unknown_source_rejected(df):
    with pytest.raises(MappingError):
        rename_mapped(df, [("nope", "x")])


def test_empty_mapping_keeps_all_columns(df):
    assert rename_mapped(df, []).columns == df.columns
    assert project_mapped(df, []).columns == df.columns


def test_project_keeps_source_names_once(df):
    out = project_mapped(df, [("status", "a"), ("STATUS", "b"), ("id", "c")])
    assert out.columns == ["status", "id"]


def test_unmapped_columns_are_pruned_from_the_scan(spark, df, workdir):
    df.write.parquet(workdir + "/t")
    out = rename_mapped(spark.read.parquet(workdir + "/t"), [("status", "s")])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<status:string>" in plan
