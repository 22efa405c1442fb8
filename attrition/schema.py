"""Declared schemas and column presets of the customer tables.

The raw export is read with these schemas rather than inferred ones, so a
column never changes type between files. The presets name the column roles
used by the analyses and by the two feature recipes.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "customer_id"
LABEL = "churn"

# Text values that count as missing, matched exactly (the tokens pandas reads as NaN).
MISSING_TOKENS = (
    "", "NA", "N/A", "NULL", "null", "None", "NaN", "nan", "n/a", "<NA>", "#N/A",
    "#N/A N/A", "#NA", "-NaN", "-nan", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN",
)

_S, _L, _D = T.StringType(), T.LongType(), T.DoubleType()

RAW_COLUMNS = (
    ("customer_id", _S), ("gender", _S), ("age", _L), ("country", _S), ("city", _S),
    ("customer_segment", _S), ("tenure_months", _L), ("signup_channel", _S),
    ("contract_type", _S), ("monthly_logins", _L), ("weekly_active_days", _L),
    ("avg_session_time", _D), ("features_used", _L), ("usage_growth_rate", _D),
    ("last_login_days_ago", _L), ("monthly_fee", _L), ("total_revenue", _L),
    ("payment_method", _S), ("payment_failures", _L), ("discount_applied", _S),
    ("price_increase_last_3m", _S), ("support_tickets", _L), ("avg_resolution_time", _D),
    ("complaint_type", _S), ("csat_score", _D), ("escalations", _L),
    ("email_open_rate", _D), ("marketing_click_rate", _D), ("nps_score", _L),
    ("survey_response", _S), ("referral_count", _L), ("churn", _L),
)
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])

# The 19 numeric features of the raw export, in export order.
NUMERIC_FEATURES = (
    "age", "tenure_months", "monthly_logins", "weekly_active_days", "avg_session_time",
    "features_used", "usage_growth_rate", "last_login_days_ago", "monthly_fee",
    "total_revenue", "payment_failures", "support_tickets", "avg_resolution_time",
    "csat_score", "escalations", "email_open_rate", "marketing_click_rate", "nps_score",
    "referral_count",
)
# Numeric features plus the label: the columns described, binned and correlated.
NUMERIC_COLUMNS = NUMERIC_FEATURES + (LABEL,)

# The 11 text features of the raw export, in export order.
TEXT_FEATURES = (
    "gender", "country", "city", "customer_segment", "signup_channel", "contract_type",
    "payment_method", "discount_applied", "price_increase_last_3m", "complaint_type",
    "survey_response",
)

# Discrete numbers treated as categories by the association tests.
DISCRETE_NUMERIC = (
    "weekly_active_days", "csat_score", "referral_count", "escalations", "monthly_fee",
    "payment_failures", "support_tickets", "features_used",
)
CATEGORICAL_COLUMNS = TEXT_FEATURES + DISCRETE_NUMERIC

# Continuous numbers whose skewness is ranked.
CONTINUOUS_COLUMNS = (
    "age", "tenure_months", "monthly_logins", "avg_session_time", "usage_growth_rate",
    "last_login_days_ago", "total_revenue", "avg_resolution_time", "email_open_rate",
    "marketing_click_rate", "nps_score",
)

# The 19 model features kept in the silver table, in silver order.
SILVER_FEATURES = (
    "customer_segment", "tenure_months", "signup_channel", "contract_type",
    "monthly_logins", "weekly_active_days", "features_used", "last_login_days_ago",
    "monthly_fee", "total_revenue", "payment_failures", "discount_applied",
    "price_increase_last_3m", "support_tickets", "avg_resolution_time", "csat_score",
    "escalations", "survey_response", "referral_count",
)
SILVER_COLUMNS = (KEY,) + SILVER_FEATURES + (LABEL,)
DROPPED_FOR_SILVER = tuple(c for c, _ in RAW_COLUMNS if c not in SILVER_COLUMNS)

# Recipe B: scaled, logged-then-scaled and one-hot blocks, in vector order.
RECIPE_B_NUMERIC = ("tenure_months", "monthly_logins", "avg_resolution_time")
RECIPE_B_LOG_NUMERIC = ("total_revenue", "last_login_days_ago")
RECIPE_B_CATEGORICAL = (
    "customer_segment", "signup_channel", "contract_type", "weekly_active_days",
    "features_used", "monthly_fee", "payment_failures", "discount_applied",
    "price_increase_last_3m", "support_tickets", "csat_score", "escalations",
    "survey_response", "referral_count",
)

REQUEST_COLUMNS = (
    ("request_id", _L), ("requested_at", T.TimestampType()), ("received_at", T.TimestampType()),
    ("source", _S), ("customer_id", _S), ("customer_segment", _S), ("contract_type", _S),
    ("signup_channel", _S), ("tenure_months", _L), ("monthly_fee", _L), ("total_revenue", _D),
    ("discount_applied", _S), ("price_increase_last_3m", _S), ("payment_failures", _L),
    ("csat_score", _D), ("survey_response", _S), ("support_tickets", _L), ("escalations", _L),
    ("avg_resolution_time", _D), ("last_login_days_ago", _D), ("monthly_logins", _L),
    ("weekly_active_days", _L), ("features_used", _L), ("referral_count", _L),
)
REQUEST_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in REQUEST_COLUMNS])

MODEL_SCORES_SCHEMA = T.StructType([
    T.StructField("model_name", _S), T.StructField("customer_id", _S),
    T.StructField("churn", _L), T.StructField("probability", _D),
    T.StructField("predicted", _L), T.StructField("scored_at", T.TimestampType()),
])

MODEL_TERMS_SCHEMA = T.StructType([
    T.StructField("model_name", _S), T.StructField("position", _L), T.StructField("term", _S),
    T.StructField("source_column", _S), T.StructField("transform", _S),
    T.StructField("level", _S), T.StructField("center", _D), T.StructField("scale", _D),
    T.StructField("weight", _D),
])

TREE_NODES_SCHEMA = T.StructType([
    T.StructField("model_name", _S), T.StructField("tree_id", _L), T.StructField("node_id", _L),
    T.StructField("left_child", _L), T.StructField("right_child", _L), T.StructField("term", _S),
    T.StructField("threshold", _D), T.StructField("cover", _D), T.StructField("gain", _D),
    T.StructField("value", _D),
])

TRAINING_EPOCHS_SCHEMA = T.StructType([
    T.StructField("run_id", _L), T.StructField("model_name", _S), T.StructField("epoch", _L),
    T.StructField("train_loss", _D), T.StructField("val_loss", _D),
    T.StructField("logged_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "churn_raw": RAW_SCHEMA,
    "score_requests": REQUEST_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "model_terms": MODEL_TERMS_SCHEMA,
    "tree_nodes": TREE_NODES_SCHEMA,
    "training_epochs": TRAINING_EPOCHS_SCHEMA,
}

# Profile fields a scoring request may set, with the dashboard form's defaults.
PROFILE_DEFAULTS = {
    "customer_segment": "SME", "contract_type": "Monthly", "signup_channel": "Web",
    "tenure_months": 12, "monthly_fee": 30, "total_revenue": 500.0,
    "discount_applied": "Yes", "price_increase_last_3m": "No", "payment_failures": 0,
    "csat_score": 3.0, "survey_response": "Satisfied", "support_tickets": 0,
    "escalations": 0, "avg_resolution_time": 24.0, "last_login_days_ago": 15.0,
    "monthly_logins": 15, "weekly_active_days": 3, "features_used": 5, "referral_count": 0,
}

# Allowed values of the dashboard form's choice fields (text compared exactly).
ALLOWED_TEXT = {
    "customer_segment": ("SME", "Individual", "Enterprise"),
    "contract_type": ("Monthly", "Yearly", "Quarterly"),
    "signup_channel": ("Web", "Mobile", "Referral"),
    "discount_applied": ("Yes", "No"),
    "price_increase_last_3m": ("Yes", "No"),
    "survey_response": ("Satisfied", "Neutral", "Unsatisfied"),
}
# Allowed values of the form's numeric choice fields.
ALLOWED_NUMBERS = {
    "monthly_fee": (10, 20, 30, 50, 70, 100),
    "payment_failures": tuple(range(0, 6)),
    "csat_score": (1.0, 2.0, 3.0, 4.0, 5.0),
    "support_tickets": tuple(range(0, 8)),
    "escalations": tuple(range(0, 5)),
    "weekly_active_days": tuple(range(0, 8)),
    "features_used": tuple(range(1, 16)),
    "referral_count": tuple(range(0, 8)),
}
# Fields the form only bounds below, by 0.
MINIMUM_ZERO = ("tenure_months", "total_revenue", "avg_resolution_time",
                "last_login_days_ago", "monthly_logins")
PROFILE_FIELDS = tuple(PROFILE_DEFAULTS)
