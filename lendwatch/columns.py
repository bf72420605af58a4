"""Column names and sentinel values shared across the library's tables."""

# Composite key for a loan; a loan id whose terms changed counts as several loans.
LOAN_KEY = ("loan_id", "customer_id", "loan_start_date", "loan_amt", "tenure")

LABEL = "target_default"
SCORE = "prediction_score"
MONTH = "prediction_month"
PSI = "score_psi_vs_baseline"
SPLIT = "split_name"

# Placeholder model name used in metadata when there is no best model.
NO_MODEL = "N/A"

# Identifier, label and split columns. Every other column of a training table is a feature.
NON_FEATURE_COLUMNS = ("loan_id", "customer_id", "loan_start_date", LABEL, SPLIT)
