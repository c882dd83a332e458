"""Tests for scans and shuffles in physical query plans."""

from __future__ import annotations

import re

import pytest

from paysieve.operators.features import GROUP_KEYS
from paysieve.plans import evaluation, exploration, network, warehouse


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir, plan_of):
    plan = plan_of(exploration.top_pair_frequency(spark, small_dir))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<buyer_id:string,seller_id:string>"
    ]
    plan = plan_of(warehouse.monthly_fraud_report(spark, small_dir, 2023, 6))
    assert "GreaterThanOrEqual(transaction_created_datetime,2023-05-01" in plan


def test_fraud_label_reads_only_company_flags(spark, small_dir, plan_of):
    plan = plan_of(warehouse.fraud_overview(spark, small_dir))
    assert (
        "struct<row_no:bigint,company_id:string,user_fraud_flag:int,blacklist_account_flag:int>"
        in plan
    )
    assert "payment_method_name" not in plan


@pytest.mark.parametrize(
    "query", [evaluation.risk_banding, warehouse.monthly_fraud_trend]
)
def test_payments_and_scores_are_each_shuffled_by_id_once(
    spark, small_dir, as_if_large, plan_of, query
):
    assert (
        plan_of(query(spark, small_dir)).count("Arguments: hashpartitioning(dpt_id")
        == 2
    )


@pytest.mark.parametrize("query", [network.account_fraud_exposure])
def test_large_tables_stay_distributed_and_in_jvm(
    spark, small_dir, as_if_large, plan_of, query
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python", plan_of(query(spark, small_dir))
    )


@pytest.mark.parametrize("query", [warehouse.transaction_detail_view])
def test_stored_payments_are_enriched_in_one_join(
    spark, small_dir, as_if_large, plan_of, query
):
    shuffles = re.findall(
        "Arguments: hashpartitioning(.*)", plan_of(query(spark, small_dir))
    )
    assert [set(re.findall(r"(\w+)#", keys)) for keys in shuffles] == [
        set(GROUP_KEYS)
    ] * 2
