"""Declared schemas of the six raw tables.

Column names are the source declarations; the types are this library's choice:
ids and labels are strings, money is ``decimal(18,2)``, hours ``decimal(10,2)``,
timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

ACCOUNTS = (
    "account_id string, account_name string, industry string, country string, signup_date date, "
    "referral_source string, plan_tier string, seats int, is_trial boolean, churn_flag boolean"
)

SUBSCRIPTIONS = (
    "subscription_id string, account_id string, start_date date, end_date date, plan_tier string, "
    "seats int, mrr_amount decimal(18,2), arr_amount decimal(18,2), is_trial boolean, "
    "upgrade_flag boolean, downgrade_flag boolean, churn_flag boolean, billing_frequency string, "
    "auto_renew_flag boolean"
)

FEATURE_USAGE = (
    "usage_id string, subscription_id string, usage_date date, feature_name string, usage_count int, "
    "usage_duration_secs int, error_count int, is_beta_feature boolean"
)

SUPPORT_TICKETS = (
    "ticket_id string, account_id string, submitted_at timestamp_ntz, closed_at timestamp_ntz, "
    "resolution_time_hours decimal(10,2), priority string, first_response_time_minutes int, "
    "satisfaction_score int, escalation_flag boolean"
)

CHURN_EVENTS = (
    "churn_event_id string, account_id string, churn_date date, reason_code string, "
    "refund_amount_usd decimal(18,2), preceding_upgrade_flag boolean, preceding_downgrade_flag boolean, "
    "is_reactivation boolean, feedback_text string"
)

SUBSCRIPTION_UPDATES = SUBSCRIPTIONS + ", updated_at timestamp_ntz, change_type string"

DDL = {
    "accounts": ACCOUNTS,
    "subscriptions": SUBSCRIPTIONS,
    "feature_usage": FEATURE_USAGE,
    "support_tickets": SUPPORT_TICKETS,
    "churn_events": CHURN_EVENTS,
    "subscription_updates": SUBSCRIPTION_UPDATES,
}

# The five tables the models read; the change feed only feeds the incremental jobs.
MODEL_SOURCES = ("accounts", "subscriptions", "feature_usage", "support_tickets", "churn_events")
RAW_TABLES = MODEL_SOURCES + ("subscription_updates",)

SUBSCRIPTION_COLUMNS = tuple(part.split()[0] for part in SUBSCRIPTIONS.split(", "))


def schema_of(name: str) -> StructType:
    """The declared schema of a raw table as a ``StructType``."""
    return StructType.fromDDL(DDL[name])


def columns_of(name: str) -> list[str]:
    return [field.name for field in schema_of(name).fields]
