"""Recurring revenue: current breakdown and month-over-month movements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_except,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    sequence,
    trunc,
    try_divide,
    when,
)

from duetide.config import Settings
from duetide.functions import labels
from duetide.functions.measures import amount_or_zero, or_zero
from duetide.plans.portfolio.snapshot import companies_on, company_id, company_timelines
from duetide.sources.scratch import materialize
from duetide.sources.tables import read_table

FEE_MOVEMENTS = ("gained", "lost", "expansion", "contraction")


def revenue_at_risk(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Sum current fees by entity, plan and core-client flag, with inactive companies' share."""
    settings = settings or Settings()
    companies = companies_on(
        read_table(spark, source, "portfolio"),
        settings.as_of,
        "entity_code",
        labels.plan_label().alias("plan"),
        labels.is_active().alias("active"),
        amount_or_zero("invoice_amount_re").alias("fee"),
        amount_or_zero("invoice_amount_re_acc").alias("accounting_fee"),
        amount_or_zero("invoice_amount_ot").alias("one_time"),
        amount_or_zero("invoice_amount_ot_disc").alias("discount"),
    )
    core_clients = (
        read_table(spark, source, "registry")
        .where(col("is_core_client") == "Yes")
        .select(company_id(), col("entitycode").alias("entity_code"), "is_core_client")
        .distinct()
    )
    return (
        companies.join(core_clients, ["company_id", "entity_code"], "left")
        .groupBy(
            "entity_code", "plan", isnotnull("is_core_client").alias("core_client")
        )
        .agg(
            count("*").alias("companies"),
            F.sum("fee").alias("recurring"),
            F.sum("accounting_fee").alias("recurring_accounting"),
            (F.sum("one_time") - F.sum("discount")).alias("one_time_net"),
            or_zero(F.sum(when(~col("active"), col("fee")))).alias("at_risk"),
        )
        .withColumn("at_risk_share", try_divide("at_risk", "recurring"))
    )


def recurring_revenue_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Split each entity's monthly fee change into new business, churn, expansion and contraction."""
    portfolio = read_table(spark, source, "portfolio")
    monthly_fees = (
        company_timelines(
            portfolio, "entity_code", amount_or_zero("invoice_amount_re").alias("fee")
        )
        .groupBy("company_id", "entity_code", trunc("day", "month").alias("month"))
        .agg(max_by("fee", "day").alias("fee"))
    )
    # Each month's closing fee is the next month's opening fee, even if the company has churned.
    balances = (
        monthly_fees.withColumn("age", explode(lit([0, 1])))
        .groupBy(
            "company_id", "entity_code", add_months("month", "age").alias("month_start")
        )
        .agg(
            or_zero(F.max(when(col("age") == 1, col("fee")))).alias("opening"),
            or_zero(F.max(when(col("age") == 0, col("fee")))).alias("closing"),
        )
    )
    change = col("closing") - col("opening")
    movement = (
        when(col("opening") == 0, "gained")
        .when(col("closing") == 0, "lost")
        .when(change > 0, "expansion")
        .otherwise("contraction")
    )
    bridge = materialize(
        balances.groupBy("entity_code", "month_start").agg(
            F.sum("opening").alias("opening"),
            *[
                F.sum(when(movement == kind, change)).alias(kind)
                for kind in FEE_MOVEMENTS
            ],
            F.sum("closing").alias("closing"),
        ),
        "bridge",
    )
    # Exclude the first month (no opening balance) and the month after the last (no closing balance).
    first_month, month_after_last = bridge.agg(
        F.min("month_start"), F.max("month_start")
    ).first()
    bounds = [lit(month).cast("date") for month in (first_month, month_after_last)]
    months = array_except(sequence(*bounds, expr("INTERVAL 1 MONTH")), array(*bounds))
    month_spine = (
        bridge.select("entity_code")
        .distinct()
        .withColumn("month_start", explode(months))
    )
    return month_spine.join(bridge, month_spine.columns, "left").na.fill(0.0)
