"""Format the human-readable reports and notes produced by pipeline runs."""

from collections.abc import Sequence

from pyspark.sql import Column, Row
from pyspark.sql.functions import col, concat_ws, format_string, when

from lendwatch.operators.governance import RETRAIN
from lendwatch.policy import Policy, format_limit


def format_heading(title: str) -> str:
    return f"{title}\n{'-' * len(title)}\n"


def format_feature_report(profile: Sequence[Row]) -> str:
    """Format the feature report from a table profile with one row per column."""
    columns = sorted(profile, key=lambda row: row.column_position)
    totals = columns[0]
    width = max(len(row.column_name) for row in columns)
    lines = [
        f"{totals.row_count:,} loans, {totals.column_count} columns, {totals.total_missing:,} missing cells.",
        "",
        *(
            f"{row.column_position:>3}  {row.column_name:<{width}}  {row.missing_cells:,} missing"
            for row in columns
        ),
    ]
    return format_heading("Training table") + "\n".join(lines) + "\n"


def describe_policy_rules(policy: Policy) -> dict[str, str]:
    """Return the model governance rules by topic, quoting the thresholds that the jobs enforce."""
    return {
        "Features": "A loan is scored as of its start date, from customer snapshots dated that day or earlier.",
        "Performance": (
            f"A month needs attention if its ROC-AUC is below {format_limit(policy.min_auc)}, "
            f"or more than {format_limit(policy.max_auc_drop)} below the holdout result."
        ),
        "Stability": f"A month has drifted if its score PSI against the baseline exceeds {format_limit(policy.max_psi)}.",
        "Retraining": (
            "Every monthly run trains afresh, and asks for retraining if its latest month breaches a limit. "
            "A model that breaches two calendar months in a row must be replaced."
        ),
        "Deployment": "Applications are scored by the model store's deployed version, in batches or as a stream.",
        "Approval": (
            "Before a production refresh the model owner signs off the metrics, the leakage checks, "
            "the feature documentation and the version kept for rollback."
        ),
    }


def format_governance_note(policy: Policy) -> str:
    rules = (
        f"{topic}: {rule}\n" for topic, rule in describe_policy_rules(policy).items()
    )
    return format_heading("Model governance") + "".join(rules)


def format_run_approval(
    run_id: str, version: int, policy: Policy, evidence: Sequence[Row]
) -> str:
    """Format a run's approval report from its evidence, which has one row per candidate, feed and feature."""

    def format_line(row: Row) -> str:
        match row.section:
            case "metrics":
                aucs = (
                    "undefined" if auc is None else f"{auc:.6f}"
                    for auc in (row.recorded_auc, row.measured_auc)
                )
                return "{}: ROC-AUC {} recorded, {} measured on {} loans.".format(
                    row.subject, *aucs, row.item_count
                )
            case "leakage":
                return f"{row.subject}: {row.item_count:,} loans use a snapshot that was loaded after their start."
            case "features":
                return f"{row.subject}: missing for {row.item_count:,} loans."
            case "rollback" if row.item_count:
                return f"Earlier versions to roll back to: {row.item_count}."
        return "There is no rollback model."

    sections = (
        format_heading(name.capitalize())
        + "".join(
            sorted(f"{format_line(row)}\n" for row in evidence if row.section == name)
        )
        for name in ("metrics", "leakage", "features", "rollback")
    )
    return "\n".join(
        [
            f"Approval of run {run_id}, model version {version}\n",
            format_governance_note(policy),
            *sections,
        ]
    )


def build_decision_notes() -> Column:
    """Build the notes column for the decision log: a retraining alert and trigger, or a no-retraining note."""

    def format_note(title: str, body: str, *columns: str) -> Column:
        return format_string(f"{format_heading(title)}{body}\n", *columns)

    alert_note = format_note(
        "Retraining alert",
        "Run %s found that the model needs retraining. %s",
        "run_id",
        "reason",
    )
    trigger_note = format_note(
        "Retraining trigger",
        "A new model is requested on the results of %s.",
        "latest_month",
    )
    no_retraining_note = format_note(
        "No retraining required",
        "Run %s keeps the current model. %s",
        "run_id",
        "reason",
    )
    return when(
        col("decision") == RETRAIN, concat_ws("\n", alert_note, trigger_note)
    ).otherwise(no_retraining_note)
