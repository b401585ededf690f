"""Test the physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from docketry.operators.lawyers import build_lawyer_lists
from docketry.plans import cases, pages, snapshots, studies
from docketry.workspace import materialize, get_scratch_root
from tests.support import make_df, get_physical_plan, records, collect_sorted_rows


@pytest.fixture(scope="module")
def at_scale(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (cases.moratorium_flags, 0),
        (cases.fta_flags, 1),
        (cases.any_judgment_flags, 1),
        (cases.evidence_flags, 2),
        (cases.final_judgments, 2),
        (snapshots.snapshot_changes, 1),
        (studies.case_timelines, 3),
    ],
)
def test_number_of_shuffles(at_scale, typical_dir, job, shuffles):
    assert (
        count_plan_nodes(get_physical_plan(job(at_scale, typical_dir)), "Exchange")
        == shuffles
    )


def test_join_is_salted_for_client_with_many_lawyers(at_scale, small_is_hot):
    names = [f"Lawyer {i}" for i in range(40)]
    lawyer_records = records("name", *zip(names), case_code="A", party_name="Roe, Sam")
    tenant_records = records(
        "name party_side", ("Roe, Sam", "Defendant"), case_code="A"
    )
    lawyers_df = make_df(at_scale, "lawyers", lawyer_records)
    parties_df = make_df(at_scale, "case_parties", tenant_records)
    lawyer_lists_df = build_lawyer_lists(lawyers_df, parties_df)
    assert re.search(
        r"hashpartitioning\(client#\d+, _salt", get_physical_plan(lawyer_lists_df)
    )
    assert collect_sorted_rows(lawyer_lists_df, "tenant_lawyer") == [
        ("; ".join(names),)
    ]


def test_study_prunes_columns_and_pushes_down_filters(at_scale, typical_dir):
    plan = get_physical_plan(studies.officer_default_rates(at_scale, typical_dir))
    assert "struct<case_code:string,location:string,case_year:int>" in plan
    assert "IsNull(canceled)" in plan


def test_top_n_limit_is_applied_before_shuffle(at_scale, typical_dir):
    assert (
        count_plan_nodes(
            get_physical_plan(studies.building_hotspots(at_scale, typical_dir)),
            "WindowGroupLimit",
        )
        == 2
    )


def test_extraction_uses_one_python_stage_and_computes_only_requested_fields(
    at_scale, typical_dir
):
    plan = get_physical_plan(pages.extract_lawyers(at_scale, typical_dir))
    assert count_plan_nodes(plan, "MapInArrow") == 1 and "EvalPython" not in plan
    assert "EqualTo(kind,detail)" in plan and "OTHER EVENTS" not in plan


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
