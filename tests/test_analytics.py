"""Test analytics that SQL cannot express, using brute-force references, error bounds or held-out data."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from creditloom.analytics.identity_clusters import cluster_customers
from creditloom.analytics.lenders import (
    resolve_alias_chains,
    lender_overlap,
    suggest_aliases,
)
from creditloom.analytics.policy_review import reconcile_labels
from creditloom.analytics.sketches import (
    QUANTILES,
    estimate_distinct_leads,
    build_monthly_lead_sketches,
)
from creditloom.jobs import models
from creditloom.operators.relational import aggregate, replace_columns
from creditloom.queries import analytics, workflows
from creditloom.queries.statements import StatementRegistry
from creditloom.sources.inputs import Inputs
from tests.builders import TODAY, collect_by_key, build_inputs, write_tables
from tests.compare import assert_same_rows, run_sql


def reference_clusters(rows):
    clusters = {
        row["cust_id"]: {row["cust_id"]} for row in rows if row["cust_id"] is not None
    }
    customers_by_identifier = defaultdict(set)
    for row in rows:
        for columns in (["voter_id"], ["national_id"], ["bank_code", "account_no"]):
            values = [row[column] for column in columns]
            if row["cust_id"] is not None and not {None, "", "NA", "NULL"} & set(
                values
            ):
                customers_by_identifier[*columns, *values].add(row["cust_id"])
    for linked_customers in customers_by_identifier.values():
        merged = set().union(*(clusters[customer] for customer in linked_customers))
        clusters.update(dict.fromkeys(merged, merged))
    return {
        customer: (min(members), len(members)) for customer, members in clusters.items()
    }


@pytest.mark.parametrize("folder", ["larger_sample_dir", "edge_dir"])
def test_identity_clusters_match_brute_force(spark, request, folder):
    folder = request.getfixturevalue(folder)
    actual_df = cluster_customers(Inputs(spark, folder)["demographics"])
    expected = reference_clusters(
        pq.read_table(f"{folder}/demographics.parquet").to_pylist()
    )
    assert (
        collect_by_key(actual_df, "cust_id", "cluster_id", "cluster_size") == expected
    )


def test_alias_chains_resolve_to_root_or_cycle(spark):
    rng = random.Random(1)
    aliases = {
        f"{graph} {name}": f"{graph} {rng.choice('abcdefgh')}"
        for graph in range(100)
        for name in rng.sample("abcdefg", rng.randint(1, 7))
    }
    aliases |= {f"chain {n}": f"chain {n + 1}" for n in range(300)}
    aliases |= {f"lasso {n}": f"lasso {n + 1 if n < 150 else 80}" for n in range(151)}
    resolved_df = resolve_alias_chains(
        spark.createDataFrame(
            pd.DataFrame(aliases.items(), columns=["name", "alias_to"])
        )
    )
    roots = collect_by_key(resolved_df, "name", "root_name", "hops", "looped")
    for name in aliases:
        path = [name]
        for _ in range(600):
            path.append(aliases.get(path[-1], path[-1]))
        terminal_nodes = set(path[300:])
        assert roots.get(name, (name, 0, False)) == (
            min(terminal_nodes),
            path.index(min(terminal_nodes)),
            len(terminal_nodes) > 1,
        )


def test_lender_overlap_is_independent_of_block_size(spark, edge_dir):
    inputs = Inputs(spark, edge_dir)
    overlap_df = lender_overlap(inputs["tradelines"], inputs.terms, block_size=2)
    assert_same_rows(
        overlap_df, run_sql(StatementRegistry()["lender_overlap"], edge_dir)
    )


def test_alias_suggestions(spark, tmp_path):
    account_counts = {
        "Alder Credit": 2,
        "Alder Credit Ltd": 5,
        "ALDER CREDIT": 9,
        "Birch & Sons Trust": 60,
        "Birch and Sons Trust Pvt. Ltd.": 3,
        "Brich & Sons Trust": 1,
        "Birch & Sons Trust ": 4,
        "Cedar Village Bank": 30,
        "Ceder Village Bank": 25,
        "Oak Co": 20,
        "Oek Co": 1,
        None: 1,
    }
    tradelines = [
        {"institution": name}
        for name, count in account_counts.items()
        for _ in range(count)
    ]
    inputs = build_inputs(spark, tmp_path, tradelines=tradelines)
    suggestions_df = suggest_aliases(inputs["tradelines"], inputs.terms)
    assert collect_by_key(
        suggestions_df, "alias_from", "alias_to", "differs_in", "round(similarity, 2)"
    ) == {
        "ALDER CREDIT": ("Alder Credit", "case", 1),
        "Birch and Sons Trust Pvt. Ltd.": ("Birch & Sons Trust", "wording", 1),
        "Brich & Sons Trust": ("Birch & Sons Trust", "spelling", 0.88),
        "Oek Co": ("Oak Co", "spelling", 0.8),
    }


def test_reconciles_arbitrary_label_tables(spark):
    stored_df = spark.sql(
        "VALUES (1, 'FA'), (2, 'FA'), (3, NULL) AS t(lead_id, action)"
    )
    new_df = spark.sql("VALUES (1, 'FA'), (2, 'AA'), (4, 'AA') AS t(lead_id, action)")
    mismatches_df = reconcile_labels(
        stored_df, new_df, label="action", only_disagreements=True
    )
    assert collect_by_key(mismatches_df, "stored_label", "new_label") == {
        "FA": "AA",
        "(none)": "AA",
    }


def test_lead_estimates_are_within_tolerance_and_merge_without_double_counting(
    spark, larger_sample_dir
):
    exact_sql = """
        SELECT institution, coalesce(month, 'all'), count(*), count(DISTINCT lead_id)
        FROM (SELECT coalesce(institution, '(none)') AS institution, lead_id,
            coalesce(strftime(date_reported, '%Y-%m'), '(none)') AS month FROM tradelines)
        GROUP BY institution, ROLLUP (month)"""
    sketches_df = build_monthly_lead_sketches(
        Inputs(spark, larger_sample_dir)["tradelines"]
    )
    merged_df = estimate_distinct_leads(sketches_df.union(sketches_df))
    actual = collect_by_key(
        merged_df, "struct(institution, report_month)", "n_accounts", "approx_leads"
    )
    expected = list(zip(*run_sql(exact_sql, larger_sample_dir).to_pydict().values()))
    assert len(actual) == len(expected)
    for institution, month, n_accounts, n_leads in expected:
        assert actual[institution, month] == (
            2 * n_accounts,
            pytest.approx(n_leads, rel=0.05, abs=2),
        )


def test_lead_estimates_ignore_duplicates_and_row_order(spark):
    df = spark.range(0, 50_000, 1, 1).selectExpr(
        "id AS lead_id", "'Alder Credit' AS institution", "date(NULL) AS date_reported"
    )
    variants = [df, df.sortWithinPartitions("lead_id", ascending=False), df.union(df)]
    baseline, *others = (
        collect_by_key(
            estimate_distinct_leads(build_monthly_lead_sketches(variant)),
            "report_month",
            "approx_leads",
        )
        for variant in variants
    )
    assert baseline == dict.fromkeys(["(none)", "all"], pytest.approx(50_000, rel=0.03))
    assert others == [baseline, baseline]


def test_ticket_quantiles_are_within_rank_error_bound(spark, larger_sample_dir):
    exact_sql = """
        SELECT coalesce(institution, '(none)'), list_sort(list(sanction_amount))
        FROM tradelines WHERE date_closed IS NULL AND sanction_amount > 0 GROUP BY 1"""
    amounts = dict(zip(*run_sql(exact_sql, larger_sample_dir).to_pydict().values()))
    actual = analytics.approx_ticket_quantiles(spark, larger_sample_dir).collect()
    assert len(actual) == len(amounts)
    for row in actual:
        values = amounts[row.institution]
        assert (row.n_accounts, row.min_sanction, row.max_sanction) == (
            len(values),
            values[0],
            values[-1],
        )
        tolerance = 0.005 * len(values) + 1
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_earner_totals(spark, tmp_path):
    template = [
        {
            "lead_id": 1,
            "cust_daily": 100.001,
            "cust_salary": 50,
            "cust_total": 150,
            "coapp_total": 0,
        },
        {"lead_id": 1, "coapp_allied": 70, "coapp_daily": 30, "coapp_total": 100.005},
    ]
    decisions = [{"new_monthly_income": 1_000}]
    data_dir = write_tables(
        tmp_path, income_template=template, decision_history=decisions
    )
    totals_df = workflows.earner_totals(spark, data_dir)
    columns = (
        "stated_total",
        "round(declared_total, 3)",
        "adds_up",
        "untouched_total",
        "synthetic",
    )
    assert collect_by_key(totals_df, "struct(row_seq, earner)", *columns) == {
        (1, "cust"): (150, 150.001, True, 50, True),
        (1, "coapp"): (0, 0, True, 0, True),
        (2, "cust"): (None, 0, False, 0, True),
        (2, "coapp"): (100.005, 100, False, 30, True),
    }
    family_totals_df = aggregate(totals_df, ["row_seq"], total="sum(scenario_total)")
    assert collect_by_key(family_totals_df, "row_seq", "total") == {1: 1_050, 2: 1_030}


def test_income_scenario_is_deterministic_uniform_and_sums_to_total(spark, edge_dir):
    scenario_df = workflows.income_scenario(spark, edge_dir)
    assert_same_rows(scenario_df, workflows.income_scenario(spark, edge_dir))
    totals_sql = f"""
        SELECT t.row_seq, trunc(coalesce(nullif(new_monthly_income, 0), family_monthly_income, 0))::BIGINT
            AS modelled_total
        FROM income_template t LEFT JOIN ({StatementRegistry()["last_history_rows"]}) USING (lead_id)"""
    assert_same_rows(
        scenario_df.select("row_seq", "modelled_total"), run_sql(totals_sql, edge_dir)
    )

    pdf = (
        scenario_df.toArrow()
        .to_pandas()
        .rename(columns=lambda name: name.removeprefix("modelled_"))
    )
    cust_income = pdf.cust_daily + pdf.cust_agriculture
    coapp_income = pdf.coapp_agriculture + pdf.coapp_allied
    assert (cust_income + coapp_income == pdf.total).all()
    sample_mask = ~pdf.lead_id.duplicated() & (pdf.total > 10_000)
    for component, total, min_share, max_share in [
        (cust_income, pdf.total, 0.40, 0.45),
        (pdf.cust_daily, cust_income, 0.65, 0.85),
        (pdf.coapp_agriculture, coapp_income, 0.65, 0.85),
    ]:
        assert component.between(min_share * total - 1, max_share * total + 1).all()
        bin_counts, _ = np.histogram(
            (component / total)[sample_mask], 4, (min_share, max_share)
        )
        assert bin_counts.min() > 0.2 * bin_counts.sum()


def test_approval_model_ranks_held_out_leads_without_label_leakage(
    spark, larger_sample_dir, output_dir
):
    inputs = Inputs(spark, larger_sample_dir)
    report = models.train_approval_model(inputs, output_dir, TODAY)
    scores_df = report.table("scores")
    held_out = scores_df.where("held_out").toArrow().to_pandas()

    def compute_auc(values: pd.Series) -> float:
        approved = held_out.approved
        return (values.rank()[approved].mean() - (approved.sum() + 1) / 2) / (
            ~approved
        ).sum()

    features = held_out.select_dtypes("float").drop(columns="probability").fillna(0)
    best_feature_auc = max(
        max(compute_auc(features[name]), 1 - compute_auc(features[name]))
        for name in features
    )
    assert compute_auc(held_out.probability) >= min(0.95, best_feature_auc + 0.05)
    reported_auc = report.manifest()["notes"]["held_out_auc"]
    assert reported_auc == pytest.approx(compute_auc(held_out.probability), abs=0.01)

    relabelled_df = replace_columns(
        inputs["decision_history"], decision="IF(lead_id % 5 = 0, 'Approve', decision)"
    )
    models.train_approval_model(
        inputs.replacing(decision_history=relabelled_df), output_dir, TODAY
    )
    assert_same_rows(
        report.table("scores").where("NOT held_out"), scores_df.where("NOT held_out")
    )


def test_instalment_model_outperforms_fixed_ratio_baseline(
    spark, larger_sample_dir, output_dir
):
    inputs = Inputs(spark, larger_sample_dir)
    report = models.train_instalment_model(inputs, output_dir, TODAY)
    sanctions_df = inputs["tradelines"].select("row_seq", "sanction_amount")
    loans = (
        report.table("estimates").join(sanctions_df, "row_seq").toArrow().to_pandas()
    )
    training = loans[loans.known & ~loans.held_out]
    held_out = loans[loans.held_out]

    def median_relative_error(estimates: pd.Series) -> float:
        return (estimates / held_out.installment_amount - 1).abs().median()

    baseline_ratio = (training.installment_amount / training.sanction_amount).median()
    assert median_relative_error(held_out.estimate) < 0.5 * median_relative_error(
        held_out.sanction_amount * baseline_ratio
    )
    reported_error = report.manifest()["notes"]["held_out_median_error"]
    assert reported_error == pytest.approx(
        median_relative_error(held_out.estimate), rel=0.05
    )


def test_instalment_estimates_are_positive_and_finite_for_edge_cases(spark, edge_dir):
    estimates = (
        analytics.instalment_model(spark, edge_dir).toArrow()["estimate"].to_numpy()
    )
    assert (estimates > 0).all() and np.isfinite(estimates).all()


def test_models_fall_back_to_defaults_without_training_data(
    spark, tmp_path, output_dir
):
    history = [{"lead_id": 1}, {"lead_id": 5, "decision": "FOIR"}]
    inputs = build_inputs(
        spark, tmp_path, decision_history=history, tradelines=[{"lead_id": 5}]
    )
    scores_df = models.train_approval_model(inputs, output_dir, TODAY).table("scores")
    assert collect_by_key(scores_df, "lead_id", "probability") == {1: 0.5, 5: 0.5}
    estimates_df = models.train_instalment_model(inputs, output_dir, TODAY).table(
        "estimates"
    )
    assert collect_by_key(estimates_df, "row_seq", "estimate") == {1: 50_000 / 24}
