"""Fixed schemas of the claims warehouse tables.

Schemas are declared rather than inferred so that a scan over many files never
has to open footers to agree on types, and so that CSV interchange files come
back with the same types they were written with.
"""

from pyspark.sql import types as T

# The 21 business columns of a claim, in the order the intake files carry them.
CLAIM_FIELDS = [
    ("claim_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("policy_type", T.StringType()),
    ("claim_type", T.StringType()),
    ("claim_date", T.DateType()),
    ("claim_amount", T.DoubleType()),
    ("deductible", T.IntegerType()),
    ("payout_amount", T.DoubleType()),
    ("claim_status", T.StringType()),
    ("processing_days", T.IntegerType()),
    ("adjuster_id", T.StringType()),
    ("province", T.StringType()),
    ("claim_frequency_90d", T.IntegerType()),
    ("amount_vs_avg_ratio", T.DoubleType()),
    ("weekend_filing", T.IntegerType()),
    ("late_reporting_days", T.IntegerType()),
    ("documentation_score", T.IntegerType()),
    ("witness_present", T.IntegerType()),
    ("police_report_filed", T.IntegerType()),
    ("previous_claims_count", T.IntegerType()),
    ("policy_age_days", T.IntegerType()),
]

CLAIM_COLUMNS = [name for name, _ in CLAIM_FIELDS]

CLAIMS_MASTER = T.StructType(
    [T.StructField(n, t, True) for n, t in CLAIM_FIELDS]
    + [
        T.StructField("is_fraud", T.BooleanType(), True),
        T.StructField("loaded_at", T.TimestampNTZType(), True),
    ]
)

CLAIMS_MASTER_COLUMNS = CLAIMS_MASTER.fieldNames()

POLICYHOLDERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("first_name", T.StringType(), True),
        T.StructField("last_name", T.StringType(), True),
        T.StructField("email", T.StringType(), True),
        T.StructField("phone", T.StringType(), True),
        T.StructField("date_of_birth", T.DateType(), True),
        T.StructField("age", T.IntegerType(), True),
        T.StructField("gender", T.StringType(), True),
        T.StructField("province", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("postal_code", T.StringType(), True),
        T.StructField("customer_since", T.DateType(), True),
        T.StructField("credit_score", T.IntegerType(), True),
        T.StructField("has_auto_policy", T.BooleanType(), True),
        T.StructField("has_home_policy", T.BooleanType(), True),
        T.StructField("premium_tier", T.StringType(), True),
    ]
)

CLAIM_SCORES = T.StructType(
    [
        T.StructField("claim_id", T.StringType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("anomaly_score", T.DoubleType(), True),
        T.StructField("ml_fraud_probability", T.DoubleType(), True),
        T.StructField("scored_at", T.TimestampNTZType(), True),
    ]
)

CLAIMS_CSV = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

POLICY_TERMS = T.StructType(
    [
        T.StructField("policy_type", T.StringType(), True),
        T.StructField("premium_tier", T.StringType(), True),
        T.StructField("deductible", T.IntegerType(), True),
        T.StructField("amount_cap", T.DoubleType(), True),
    ]
)

POLICIES = T.StructType(
    [
        T.StructField("policy_term_id", T.LongType(), True),
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("policy_type", T.StringType(), True),
        T.StructField("term_start", T.DateType(), True),
        T.StructField("term_end", T.DateType(), True),
        T.StructField("annual_premium", T.DoubleType(), True),
    ]
)

MODEL_SCORES = T.StructType(
    [
        T.StructField("claim_id", T.StringType(), True),
        T.StructField("model_version", T.StringType(), True),
        T.StructField("anomaly_score", T.DoubleType(), True),
        T.StructField("ml_fraud_probability", T.DoubleType(), True),
        T.StructField("scored_at", T.TimestampNTZType(), True),
    ]
)

# Columns a scored claim carries after the risk derivation.
SCORE_DERIVED = [
    "anomaly_score",
    "ml_fraud_probability",
    "risk_score",
    "risk_category",
    "flagged_for_review",
    "requires_investigation",
]

TABLE_SCHEMAS = {
    "claims_master": CLAIMS_MASTER,
    "policyholders": POLICYHOLDERS,
    "claim_scores": CLAIM_SCORES,
    "claims_csv": CLAIMS_CSV,
    "policy_terms": POLICY_TERMS,
    "policies": POLICIES,
    "model_scores": MODEL_SCORES,
}
