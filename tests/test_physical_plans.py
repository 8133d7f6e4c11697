"""Test the physical plan properties that determine query cost on large tables."""

import re

import pytest

from mailgauge.plans import dashboard, network, summaries, trends


@pytest.fixture
def plan_of(spark, sample_tables, capsys):
    def explain_query(query):
        query(spark, sample_tables).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def find_extract_scans(plan):
    return [
        node
        for node in plan.split("\n\n")
        if "Scan parquet" in node and "overall_moe:double" in node
    ]


def test_summaries_use_single_scan_with_predicate_pushdown_and_no_python_udfs(plan_of):
    plan = plan_of(summaries.summaries_one_pass)
    (scan,) = find_extract_scans(plan)
    for predicate in (
        "Not(EqualTo(orgn_zip_5,-1))",
        "IsNotNull(score)",
        "LessThanOrEqual(overall_moe,0.05)",
    ):
        assert predicate in scan
    assert not re.search("SortMergeJoin|NestedLoop|CartesianProduct|Python|Arrow", plan)


def test_rural_ranking_prunes_columns_and_uses_inner_broadcast_join(plan_of):
    plan = plan_of(dashboard.worst_rural_mail_types)
    assert (
        "struct<orgn_zip_5:string,prodt:string,score:double,overall_moe:double>"
        in find_extract_scans(plan)[0]
    )
    assert "BroadcastHashJoin Inner" in plan


def test_origin_dest_labelling_does_not_shuffle(plan_of):
    assert not re.search(r"\bExchange", plan_of(summaries.label_both_ends))


@pytest.mark.usefixtures("nothing_fits")
def test_oversized_zip_list_is_not_broadcast(plan_of):
    assert "Broadcast" not in plan_of(summaries.label_both_ends)


def test_worst_rural_lanes_uses_one_shuffle_and_no_global_sort(plan_of):
    plan = plan_of(network.worst_rural_lanes)
    assert (
        "TakeOrderedAndProject" in plan and len(re.findall(r"\) Exchange", plan)) == 1
    )


@pytest.mark.parametrize("query", [trends.kpi_history, trends.unweighted_merge_drift])
def test_rows_are_aggregated_before_file_listing_join(plan_of, query):
    nodes = plan_of(query).split("\n\n")
    aggregate_index = next(
        i
        for i, node in enumerate(nodes)
        if re.search(r"Keys \[\d\]: \[file_name", node)
    )
    assert aggregate_index < next(
        i for i, node in enumerate(nodes) if "Left keys [1]: [file_name" in node
    )
