"""Subscription analytics: plan engagement, retention, plan migrations and revenue attribution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    get,
    lit,
    sort_array,
    struct,
    trunc,
    when,
)

from playlake.functions.clock import date_literal, month_index
from playlake.functions.text import normalize_label
from playlake.gold.marts import total_watch_minutes
from playlake.operators.joins import join_dimension
from playlake.runtime.scratch import materialize
from playlake.silver.merging import join_old_and_new

# Monthly spend above this threshold is treated as a data entry or billing error.
MAX_MONTHLY_FEE = 500.0

# Session and account columns included in the plan reports.
PLAY_COLUMNS = (
    "session_id",
    "user_id",
    "movie_id",
    "watch_date",
    "watch_duration_minutes",
)
PLAN_COLUMNS = ("extract_date", "subscription_plan", "monthly_spend", "is_active")


def compute_plan_engagement(sessions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate accounts, viewing activity and monthly spend by subscription plan and home country."""
    per_user = sessions.groupBy("user_id").agg(
        count("*").alias("sessions"), total_watch_minutes()
    )
    return (
        accounts.join(per_user, "user_id", "left")
        .groupBy("subscription_plan", "country")
        .agg(
            count("*").alias("accounts"),
            count("sessions").alias("watching_accounts"),
            coalesce(F.sum("sessions"), lit(0)).alias("sessions"),
            coalesce(F.sum("total_watch_minutes"), lit(0)).alias("total_watch_minutes"),
            F.sum("monthly_spend").alias("total_monthly_spend"),
        )
    )


def compute_cohort_retention(sessions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the share of each subscription-month cohort that watched in that month and each later month."""
    cohort_members = accounts.select(
        "user_id", trunc("subscription_start_date", "month").alias("cohort_month")
    ).dropna()
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    active_months = sessions.select(
        "user_id", month_index(col("watch_date")).alias("month")
    ).distinct()
    active_counts = (
        active_months.join(cohort_members, "user_id")
        .withColumn("months_since", col("month") - month_index(col("cohort_month")))
        .filter(col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_accounts"))
    )
    retention_rate = col("active_accounts") / col("cohort_size")
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_accounts",
        retention_rate.alias("retention"),
    )


def find_lapsed_accounts(
    sessions: DataFrame, accounts: DataFrame, run_date: date, idle_days: int = 30
) -> DataFrame:
    """Return active accounts with no session in the `idle_days` before `run_date`, including any that never watched."""
    cutoff_date = date_literal(run_date)
    prior_sessions = sessions.filter(col("watch_date") < cutoff_date)
    last_watch_dates = prior_sessions.groupBy("user_id").agg(
        F.max("watch_date").alias("last_watch_date")
    )
    return (
        accounts.filter(col("is_active") & col("user_id").isNotNull())
        .join(last_watch_dates, "user_id", "left")
        .select("user_id", "subscription_plan", "monthly_spend", "last_watch_date")
        .withColumn("days_idle", datediff(cutoff_date, "last_watch_date"))
        .filter(col("days_idle").isNull() | (col("days_idle") > idle_days))
    )


def compute_plan_migrations(
    old_accounts: DataFrame, new_accounts: DataFrame
) -> DataFrame:
    """Count accounts per plan transition between two extracts, with their total spend before and after.

    Only active accounts have a plan, so closed or deactivated accounts are labelled `left`, and new or reactivated
    accounts `joined`. The rest are labelled `stayed` or `switched`. Plan names are normalized before comparison.
    """

    def get_active_plans(accounts: DataFrame) -> DataFrame:
        active = accounts.filter(col("is_active") & col("user_id").isNotNull())
        return active.select(
            "user_id",
            normalize_label(col("subscription_plan")).alias("plan"),
            "monthly_spend",
        )

    joined = join_old_and_new(
        get_active_plans(old_accounts),
        get_active_plans(new_accounts),
        "user_id",
        ["plan", "monthly_spend"],
    )
    old, new = col("old"), col("new")
    migration_type = (
        when(old.isNull(), "joined")
        .when(new.isNull(), "left")
        .when(old.plan.eqNullSafe(new.plan), "stayed")
        .otherwise("switched")
    )
    return joined.groupBy(
        migration_type.alias("move"),
        old.plan.alias("from_plan"),
        new.plan.alias("to_plan"),
    ).agg(
        count("*").alias("accounts"),
        F.sum(old.monthly_spend).alias("spend_before"),
        F.sum(new.monthly_spend).alias("spend_after"),
    )


def attribute_spend(
    sessions: DataFrame,
    accounts: DataFrame,
    start_date: date,
    end_date: date,
    max_fee: float = MAX_MONTHLY_FEE,
) -> DataFrame:
    """Attribute subscription revenue to each month and title, for comparison with licensing costs.

    Each account's positive monthly spend is allocated across the titles it watched that month, pro rata by minutes.
    Unlike pooling minutes across accounts, this caps an account's contribution at its own spend, regardless of usage.

    Spend counts as paid if the account is active (as in `compute_plan_migrations`), the amount is at most `max_fee`,
    and the month is in the billing period from `start_date` to `end_date`. All other spend is allocated the same way
    and reported as `doubtful_spend`.
    """
    valid_sessions = sessions.filter(col("watch_duration_minutes") > 0).dropna(
        subset=["user_id", "movie_id", "watch_date"]
    )
    month = trunc("watch_date", "month").alias("month")
    watch_totals = materialize(
        valid_sessions.groupBy("user_id", month, "movie_id").agg(total_watch_minutes())
    )
    minutes = col("total_watch_minutes")
    spend = col("monthly_spend")
    in_billing_period = col("month").between(
        date_literal(start_date.replace(day=1)), date_literal(end_date)
    )
    paid_condition = (
        col("is_active").eqNullSafe(True) & (spend <= max_fee) & in_billing_period
    )
    rates = (
        watch_totals.groupBy("user_id", "month")
        .agg(F.sum(minutes).alias("all_minutes"))
        .join(accounts.filter(spend > 0), "user_id")
        .select(
            "user_id",
            "month",
            (spend / col("all_minutes")).alias("per_minute"),
            paid_condition.alias("is_paid"),
        )
    )
    is_paid = col("is_paid")
    allocated_spend = minutes * col("per_minute")
    return (
        join_dimension(watch_totals, rates, ["user_id", "month"])
        .groupBy("month", "movie_id")
        .agg(
            count_if(is_paid).alias("paying_viewers"),
            F.sum(when(is_paid, minutes).otherwise(0)).alias("paid_minutes"),
            F.sum(when(is_paid, allocated_spend).otherwise(0)).alias(
                "attributed_spend"
            ),
            F.sum(when(~is_paid, allocated_spend).otherwise(0)).alias("doubtful_spend"),
        )
    )


def join_plans_as_of(
    sessions: DataFrame, versions: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Join each session to the `PLAN_COLUMNS` of its account's latest version on or before its `watch_date`.

    The columns are null if no such version exists. Each account's versions (one per extract) are collected into an
    array, so sessions are joined once with no fan-out or sort, even for skewed accounts. See `join_dimension` for
    `keys_from`.
    """
    versions_desc = sort_array(collect_list(struct(*PLAN_COLUMNS)), asc=False).alias(
        "versions"
    )
    with_versions = join_dimension(
        sessions,
        versions.groupBy("user_id").agg(versions_desc),
        "user_id",
        "left",
        keys_from,
    )
    effective_version = get(
        F.filter("versions", lambda version: version.extract_date <= col("watch_date")),
        0,
    )
    return with_versions.withColumn("in_force", effective_version).select(
        *sessions.columns, "in_force.*"
    )
