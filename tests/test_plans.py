"""Physical plans: one pruned scan, partial aggregation, no reshuffled text."""

import os

import pytest

from charstats.plans import corpus_lines, shared_text

import compare


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_letter_shares_plan(spark):
    df = corpus_lines.letter_shares(spark, compare.data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<text:string>" in plan
    assert "MapInArrow" in plan and "partial_sum" in plan
    assert "Exchange RoundRobin" not in plan


def test_grouped_shares_shuffle_only_aggregated_rows(spark):
    df = corpus_lines.letter_shares_by_file(spark, compare.data_dir("sf0.001"))
    plan = plan_text(df)
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<file:string,text:string>" in plan
    assert "partial_sum" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_dense_shares_need_no_join(spark):
    df = shared_text.document_letter_shares_dense(spark, compare.data_dir("sf0.001"))
    plan = plan_text(df)
    assert "Join" not in plan
    assert plan.count("FileScan parquet") == 1


def test_filters_reach_the_scan(spark):
    from pyspark.sql import functions as F

    from charstats.plans.tables import table_path
    from charstats.sources import read_table

    path = table_path(compare.data_dir("sf0.001"), "documents")
    df = read_table(spark, path, ["lang", "text"]).where(F.col("lang") == "en")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,en)]" in plan
    assert os.path.exists(path)


@pytest.mark.parametrize(
    "module, name, schema",
    [
        ("corpus_lines", "letter_shares_by_month", "struct<modified:timestamp,text:string>"),
        ("corpus_lines", "explode_chars", "struct<file:string,offset:bigint,text:string>"),
        ("raw_files", "byte_histogram", "struct<content:binary>"),
        ("shared_text", "document_letter_shares_by_source", "struct<text:string,source:string>"),
        ("shared_text", "page_html_letter_shares", "struct<html:string>"),
        ("stored_partials", "merge_partials_global_share", "struct<shard:bigint,attempt:int,letter:string,n:bigint,total:bigint>"),
    ],
)
def test_queries_read_only_their_columns(spark, module, name, schema):
    import importlib

    query = getattr(importlib.import_module(f"charstats.plans.{module}"), name)
    plan = plan_text(query(spark, compare.data_dir("sf0.001")))
    assert f"ReadSchema: {schema}" in plan
