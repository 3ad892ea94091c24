"""Tests for the query plan properties that determine scalability on a cluster."""

import re
from collections import Counter
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from creditloom import scratch
from creditloom.jobs.credit_reports import publish_field_report
from creditloom.observing import measured
from creditloom.operators import key_filter, reporting
from creditloom.operators.relational import aggregate, join_lookup
from creditloom.operators.sharding import HOT_KEY_ROWS_SETTING, Sharding
from creditloom.plans.no_hit import NoHitScoring
from creditloom.plans.standard import StandardScoring
from creditloom.plans.workflows import TriagePipeline
from creditloom.policy import Policy
from creditloom.queries import analytics, no_hit, standard, workflows
from creditloom.session import configure_session
from creditloom.sinks.reports import ReportDraft
from creditloom.sources.inputs import Inputs
from tests.builders import (
    POLICY_SHEET,
    TODAY,
    collect_by_key,
    get_final_plan,
    build_inputs,
    scanned_paths,
    settings,
    get_shuffle_row_counts,
)
from tests.compare import assert_same_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
# AQE would coalesce the small test partitions, hiding how rows were distributed.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.mark.parametrize("kind", [StandardScoring, NoHitScoring])
def test_scoring_shuffles_accounts_once_and_stays_in_the_jvm(spark, sample_dir, kind):
    """Simulate large tables, where only the policy is small enough to broadcast."""
    inputs = Inputs(spark, sample_dir)
    policy = Inputs(spark, sample_dir).policy
    inputs.once(
        "policy", lambda: Policy(F.broadcast(policy.names), F.broadcast(policy.aliases))
    )
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_final_plan(kind(inputs, TODAY).totals)
    shuffle_keys = [
        re.sub(r"#\w+", "", keys)
        for keys in re.findall(r"Exchange \w+\((.*), 8\)", plan)
    ]
    assert shuffle_keys == [
        "lead_id",
        "lead_id, lender",
        "lead_id, shard",
        "lead_id, shard",
    ]
    assert not re.search("Python|Arrow|SinglePartition|Cartesian|NestedLoop", plan)


def test_field_report_writes_loan_sheet_without_materialising_accounts(
    spark, sample_dir, output_dir, monkeypatch
):
    original_write = ReportDraft.write
    input_files = {}

    def spy_write(draft, name, rows, *args, **options):
        input_files[name] = rows.inputFiles()
        return original_write(draft, name, rows, *args, **options)

    monkeypatch.setattr(ReportDraft, "write", spy_write)
    inputs = Inputs(spark, sample_dir)
    published_df = publish_field_report(inputs, output_dir, TODAY).table("loanwise")
    assert any("tradelines.parquet" in file for file in input_files["loanwise"])
    expected_df = reporting.build_loan_sheet(
        StandardScoring(inputs, TODAY).accounts, inputs["applications"], TODAY
    )
    assert published_df.columns == expected_df.columns
    assert_same_rows(published_df, expected_df)


def test_accounts_are_sorted_once_and_ranked_across_duplicate_leads(spark, tmp_path):
    inputs = build_inputs(
        spark, tmp_path, leads=[{"lead_id": 1}] * 2, tradelines=[{"lead_id": 1}] * 2
    )
    with settings(spark, NO_BROADCAST_CONF):
        scoring = StandardScoring(inputs, TODAY)
        ranked_df = scoring.sharding.attach_leads(
            *scoring.join_sides, rank_by="institution"
        )
        # One of the two sorts is on the leads side of the join.
        assert get_final_plan(ranked_df).count("Sort [lead_id") == 2
    assert sorted(row.duplicate_rank for row in scoring.cleaned.collect()) == [
        1,
        2,
        3,
        4,
    ]


def test_triage_shuffles_applications_once_by_lead_and_once_by_customer(
    spark, tmp_path
):
    inputs = build_inputs(
        spark,
        tmp_path,
        applications=[{"lead_id": lead_id} for lead_id in range(777)],
        decision_history=[{"lead_id": 1}],
        disbursements=[{"cust_id": 1}],
        lead_lists=[{"list_name": "approved", "lead_id": 1}],
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            get_shuffle_row_counts(
                TriagePipeline(inputs, TODAY, inputs["decision_history"]).actions
            ).count(777)
            == 2
        )


@pytest.mark.parametrize("kind", [StandardScoring, NoHitScoring])
def test_codegen_methods_stay_within_jit_size_limit(spark, sample_dir, kind):
    decisions_df = kind(Inputs(spark, sample_dir), TODAY).decisions.select(
        "lead_id", "decision"
    )
    decisions_df.collect()
    stages = decisions_df._jdf.queryExecution().debug().codegenToSeq()
    method_sizes = [
        stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size())
    ]
    assert 0 < max(method_sizes) <= 8_000


@pytest.mark.parametrize("kind", [StandardScoring, NoHitScoring])
def test_filtering_on_derived_column_does_not_inflate_plan(spark, sample_dir, kind):
    def get_plan_size(df):
        return len(df._jdf.queryExecution().optimizedPlan().toString())

    scoring = kind(Inputs(spark, sample_dir), TODAY)
    for df, predicate in [
        (scoring.decisions, "decision = 'FOIR'"),
        (scoring.accounts, "final_remark = '-'"),
    ]:
        assert get_plan_size(df.where(predicate)) < 1.5 * get_plan_size(df)


@pytest.mark.parametrize("sanction", ["id", "0"], ids=["hot lead", "hot account"])
def test_hot_key_is_spread_across_partitions_and_ranked_correctly(spark, sanction):
    n_rows = 200_000
    accounts_df = spark.range(n_rows).selectExpr(
        "id AS row_seq",
        "IF(id % 2 = 0, -1, id) AS lead_id",
        f"double({sanction}) AS sanction",
        "DATE '2025-06-01' AS opened",
    )
    with settings(
        spark, NO_BROADCAST_CONF | NO_COALESCE_CONF | {HOT_KEY_ROWS_SETTING: 1_000}
    ):
        sharding = Sharding.measure(accounts_df)
        df = sharding.attach_leads(accounts_df, spark.range(-1, n_rows).toDF("lead_id"))
        df = sharding.with_lead_total(
            sharding.with_duplicate_rank(df, "'same'"), "total", "1"
        )
        result_pdf = (
            df.selectExpr("*", "spark_partition_id() AS task").toArrow().to_pandas()
        )

    is_hot_key = result_pdf.lead_id == -1
    assert len(result_pdf) == n_rows
    assert max(Counter(result_pdf.task).values()) < n_rows / 3
    assert (result_pdf.total == is_hot_key * (n_rows // 2 - 1) + 1).all()
    assert (
        result_pdf.duplicate_rank
        == is_hot_key * (sanction == "0") * (result_pdf.row_seq // 2) + 1
    ).all()


@pytest.mark.parametrize(
    ("filter_bytes", "least_spared"),
    [(key_filter.DEFAULT_MAX_BYTES, 0.98), (640, 0.7), (64, 0)],
)
def test_accounts_of_stale_leads_are_pruned_before_shuffle(
    spark, tmp_path, filter_bytes, least_spared
):
    leads = [
        {"lead_id": lead_id} | ({"ccr_date": None} if lead_id % 10 else {})
        for lead_id in range(10_000)
    ]
    inputs = build_inputs(
        spark,
        tmp_path,
        leads=leads,
        tradelines=[{"lead_id": n // 3} for n in range(30_000)],
    )
    with settings(
        spark, NO_BROADCAST_CONF | {key_filter.MAX_BYTES_SETTING: filter_bytes}
    ):
        joined_df = StandardScoring(inputs, TODAY).attached.select("lead_id")
        n_pruned = 30_000 - max(get_shuffle_row_counts(joined_df))
        assert Counter(row.lead_id for row in joined_df.collect()) == dict.fromkeys(
            range(0, 10_000, 10), 3
        )
    assert n_pruned >= least_spared * 27_000
    assert (n_pruned > 0) == (least_spared > 0)


def test_scoring_lead_subset_prunes_most_other_accounts_before_shuffle(spark, tmp_path):
    leads = [{"lead_id": lead_id} for lead_id in range(10_000)]
    inputs = build_inputs(
        spark,
        tmp_path,
        leads=leads,
        tradelines=[{"lead_id": n // 3} for n in range(30_000)],
    )
    scoring = StandardScoring(inputs, TODAY)
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = scoring.only(
            scoring.applicants.where("lead_id % 100 = 0")
        ).attached.select("lead_id")
        assert max(get_shuffle_row_counts(joined_df)) < 600
        assert Counter(row.lead_id for row in joined_df.collect()) == dict.fromkeys(
            range(0, 10_000, 100), 3
        )


def test_join_lookup_supports_aqe_skew_join(spark):
    skewed_df = spark.range(200_000).selectExpr(
        "IF(id % 2 = 0, 0, id % 999) AS k", "xxhash64(id) AS v"
    )
    lookup_df = aggregate(spark.range(5_000), ["id % 999 AS k"], first="min(id)")
    small_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(configure_session(spark), NO_BROADCAST_CONF | small_thresholds):
        assert "skew=true" in get_final_plan(
            join_lookup(skewed_df, lookup_df, ["k"]).selectExpr("max(v + first)")
        )


@pytest.mark.parametrize(
    "joins", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_large_policy_applies_with_either_join_strategy(spark, tmp_path, joins):
    aliases = [
        {"alias_from": f"Outlet {n}", "alias_to": "Alder Credit"} for n in range(25_000)
    ]
    accounts = [
        {"institution": name}
        for name in ("Outlet 0", "Outlet 24999", "Alder Credit", "Elm Fund")
    ]
    inputs = build_inputs(
        spark,
        tmp_path,
        leads=[{}],
        tradelines=accounts,
        policy_sheet=POLICY_SHEET + aliases,
    )
    with settings(spark, joins):
        assert collect_by_key(
            StandardScoring(inputs, TODAY).totals, "lead_id", "lenders"
        ) == {1: 2}


def test_large_alias_table_adds_one_shuffle_and_policy_lists_stay_broadcast(
    spark, tmp_path
):
    aliases = [
        {"alias_from": f"Outlet {n}", "alias_to": "Alder Credit"} for n in range(25_000)
    ]
    inputs = build_inputs(
        spark,
        tmp_path,
        leads=[{}],
        tradelines=[{}],
        policy_sheet=POLICY_SHEET + aliases,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        plan = get_final_plan(StandardScoring(inputs, TODAY).totals)
    shuffle_keys = set(re.findall(r"Exchange hashpartitioning\((\w+)#", plan))
    assert shuffle_keys == {"lead_id", "bare_name", "_variant"}


@pytest.mark.parametrize(
    ("query", "most_scans"),
    [
        # Accounts are scanned for skew detection, for the skewed lead's totals, and for scoring.
        (no_hit.no_hit_loanwise, {"tradelines": 3, "leads": 2}),
        (standard.first_decision, {"tradelines": 2, "leads": 2, "disbursements": 1}),
        # Appraisal lines are scanned once for their date units and once for their keys.
        (workflows.sync_appraisal, {"tradelines": 2, "appraisal_lines": 2}),
        (analytics.policy_comparison, {"tradelines": 4}),
    ],
)
def test_skewed_lead_does_not_multiply_scans(
    spark, larger_sample_dir, query, most_scans
):
    with settings(spark, {HOT_KEY_ROWS_SETTING: 1_000}):
        assert StandardScoring(
            Inputs(spark, larger_sample_dir), TODAY
        ).sharding.heavy_leads
        with scanned_paths(spark) as paths:
            query(spark, larger_sample_dir).write.format("noop").mode("append").save()
    scan_counts = Counter(Path(path).stem for path in paths)
    assert {table: scan_counts[table] for table in most_scans} == most_scans


def test_intermediates_use_shared_folder_and_cleanup_preserves_other_contents(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "test.shared.folder")
    monkeypatch.setattr(scratch, "_intermediate_folders", [])
    (tmp_path / "not ours").mkdir()
    with settings(spark, {"test.shared.folder": str(tmp_path)}):
        assert scratch.materialise(spark.range(3)).count() == 3
    assert len(list(tmp_path.iterdir())) == 2
    scratch.delete_intermediates(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["not ours"]


def test_scratch_folder_falls_back_to_warehouse_without_checkpoint_dir(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "test.unset.folder")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch.scratch_folder(spark).startswith(
        spark.conf.get("spark.sql.warehouse.dir")
    )


def test_materialise_rejects_warehouse_not_shared_by_executors(
    spark, tmp_path, monkeypatch
):
    def measure_with_missing_file(write, rows, **measures):
        stored_df, metrics = measured(write, rows, **measures)
        return spark.read.parquet(*stored_df.inputFiles()[1:]), metrics

    monkeypatch.setattr(scratch, "_named_folder", lambda _: None)
    monkeypatch.setattr(scratch, "runs_locally", lambda _: False)
    monkeypatch.setattr(
        scratch, "scratch_folder", lambda _: str(tmp_path / uuid4().hex)
    )
    assert scratch.materialise(spark.range(9)).count() == 9
    monkeypatch.setattr(scratch, "measured", measure_with_missing_file)
    with pytest.raises(OSError, match="do not share"):
        scratch.materialise(spark.range(0, 9, 1, 3))
