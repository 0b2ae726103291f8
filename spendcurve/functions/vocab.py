"""Domain vocabulary of the cost export: the values results depend on."""

from __future__ import annotations

# The four cost types of the export.
ON_DEMAND = "On Demand Usage"
DISCOUNTED = "Usage with Discount"
SPOT = "Spot Usage"
UNUSED = "Unused Commitment"
COST_TYPES = (ON_DEMAND, SPOT, UNUSED, DISCOUNTED)

# Collapsed commitment-key prefixes a clean export may contain.
EXPECTED_COMMITMENT_PREFIXES = (
    "None",
    "AWS#Compute",
    "AWS#Compute-EC2",
    "AWS#Database",
    "AWS#Database-OpenSearch",
    "AWS#Sagemaker",
    "AWS#AmazonRDS-Database Instance",
    "AWS#AmazonElastiCache-Cache Instance",
    "AWS#AmazonES-Amazon OpenSearch Service Instance",
)

# Savings-plan scopes that collapse to their prefix (other keys keep two '#' parts).
COLLAPSED_PLAN_PREFIXES = ("AWS#Compute", "AWS#Database", "AWS#Sagemaker")

# Compute scope prefix of the commitment key.
COMPUTE_SCOPE = "AWS#Compute"

# Columns each input must have before any value check runs.
REQUIRED_USAGE_COLUMNS = (
    "timestamp",
    "billing_period",
    "product_code",
    "usage_amount",
    "on_demand_cost",
    "amortized_cost",
    "commitment_key",
    "commitment",
    "cost_type",
)
REQUIRED_PRICING_COLUMNS = (
    "price_list_key",
    "instrument_type",
    "term_months",
    "payment_option",
    "rate",
    "offering_class",
)

# The 15 columns of the cost export, in stored order.
USAGE_COLUMNS = (
    "timestamp",
    "billing_period",
    "product_code",
    "usage_type",
    "instance_type",
    "usage_amount",
    "on_demand_cost",
    "amortized_cost",
    "price_list_key",
    "commitment_key",
    "account_id",
    "commitment",
    "cost_type",
    "baseline_covered",
    "baseline_max",
)

# Instrument family labels for the savings decomposition.
FAMILY_SPOT = "Spot (non-commitment cost)"
FAMILY_ON_DEMAND = "On Demand / No Commitment"
FAMILY_COMPUTE_SP = "Compute Savings Plan"
FAMILY_DATABASE_SP = "Database Savings Plan"
FAMILY_SAGEMAKER_SP = "SageMaker Savings Plan"
FAMILY_RESERVED = "Reserved Instance"
FAMILY_NOT_ELIGIBLE = "Not Commitment-Eligible"
FAMILY_ELIGIBLE_UNCOVERED = "Commitment-Eligible Uncovered"

# The savings-plan offer the optimizer prices compute usage at.
PINNED_OFFER = {
    "instrument_type": "compute_savings_plan",
    "term_months": 36,
    "payment_option": "no_upfront",
    "offering_class": "savings_plan",
}

# Tolerances of the optimizer and its checks.
VALIDITY_TOLERANCE = 1e-9
OPTIMUM_TOLERANCE = 1e-9
RECONCILIATION_TOLERANCE = 1e-6

# Sizing thresholds of the commitment audit.
UNDER_UTILIZED = 0.85
WASTE_SHARE_LIMIT = 0.15
FULLY_UTILIZED = 0.98
