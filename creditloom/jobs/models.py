"""Train and store the ML models and build mergeable sketches.

Each model is reloaded from storage before scoring, so the metrics describe the saved artifact.
"""

from datetime import date

from creditloom.analytics import approval_model, instalment_model, sketches
from creditloom.analytics.approval_model import ApprovalModel
from creditloom.analytics.instalment_model import InstalmentModel
from creditloom.scratch import materialise
from creditloom.sinks.reports import Report
from creditloom.sources.inputs import Inputs


def train_approval_model(inputs: Inputs, output_dir: str, run_date: date) -> Report:
    """Train the approval model and publish it with per-lead approval probabilities and the holdout AUC."""
    examples = materialise(
        approval_model.build_training_examples(inputs["decision_history"])
    )
    report = Report(inputs.spark, output_dir, "approval_model", run_date)
    with report.publishing() as draft:
        model_path = f"{draft.folder}/model"
        ApprovalModel.fit(examples.filter("NOT held_out")).save(model_path)
        predictions = draft.write(
            "scores", ApprovalModel.load(inputs.spark, model_path).score(examples)
        )
        draft.notes["held_out_auc"] = approval_model.compute_roc_auc(
            predictions.filter("held_out")
        )
    return report


def train_instalment_model(inputs: Inputs, output_dir: str, run_date: date) -> Report:
    """Train the microfinance instalment model and publish it with per-loan estimates and the holdout error."""
    loans = instalment_model.examples(inputs["tradelines"])
    report = Report(inputs.spark, output_dir, "instalment_model", run_date)
    with report.publishing() as draft:
        model_path = f"{draft.folder}/model"
        InstalmentModel.fit(loans.filter("known AND NOT held_out")).save(model_path)
        predictions = InstalmentModel.load(inputs.spark, model_path).score(loans)
        columns = ("row_seq", "known", "held_out", "installment_amount", "estimate")
        held_out = draft.write("estimates", predictions.selectExpr(*columns)).filter(
            "held_out"
        )
        draft.notes["held_out_median_error"] = instalment_model.median_relative_error(
            held_out
        )
    return report


def store_lead_sketches(inputs: Inputs, output_dir: str, run_date: date) -> Report:
    """Publish one mergeable sketch of the leads per institution and reporting month."""
    report = Report(inputs.spark, output_dir, "lead_sketches", run_date)
    return report.publish(
        {"sketches": sketches.build_monthly_lead_sketches(inputs["tradelines"])}
    )
