"""Raw and prepared extracts of today's served companies: plan, software, backlog and extension."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    lit,
    when,
)

from duetide.config import Settings
from duetide.functions import labels, terms
from duetide.functions.dates import filing_deadline, next_deadline, parse_date
from duetide.functions.measures import or_zero, reported_stock
from duetide.operators.cleaning import clean_by_type, fill_by_type
from duetide.operators.joins import lookup_join, repeat_rows
from duetide.plans.portfolio.snapshot import (
    accountant,
    companies_on,
    company_id,
    served_today,
)
from duetide.sources.tables import read_table


def live_extensions(subscriptions: DataFrame) -> DataFrame:
    """Return ``company_id`` and ``subscription_id`` for each active filing extension row."""
    active = subscriptions.where(terms.is_live_extension())
    return active.select(col("company").alias("company_id"), "subscription_id")


def with_extension(df: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Add ``has_extension`` by ``company_id``. Multiple extensions do not duplicate rows."""
    extension_holders = live_extensions(subscriptions).select("company_id").distinct()
    flagged = lookup_join(
        df, extension_holders.withColumn("has_extension", lit(True)), ["company_id"]
    )
    return flagged.withColumn("has_extension", isnotnull("has_extension"))


def extract(
    portfolio: DataFrame,
    registry: DataFrame,
    subscriptions: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return today's served rows, repeated for each pair of registry record and active extension.

    Neither table adds a column that varies within a company, so both are aggregated to counts
    before the join and the fan-out is deferred to the last step.
    """
    with_counts = extract_with_counts(portfolio, registry, subscriptions, settings)
    return repeat_rows(with_counts, col("copies")).drop("copies")


def extract_with_counts(
    portfolio: DataFrame,
    registry: DataFrame,
    subscriptions: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return today's served rows with ``copies``, each row's repeat count in the extract."""
    records = registry.where(col("entitycode") == settings.entity)
    match_counts = (
        records.select(company_id(), lit(1).alias("record"))
        .unionByName(live_extensions(subscriptions), allowMissingColumns=True)
        .groupBy("company_id")
        .agg(
            count("record").alias("records"),
            count("subscription_id").alias("extensions"),
        )
    )
    with_counts = lookup_join(
        _select_report_columns(served_today(portfolio, settings)),
        match_counts,
        ["company_id"],
    )
    copies = greatest("records", lit(1)) * greatest("extensions", lit(1))
    derived_columns = {
        "eot_extension": _extension_name(col("extensions") > 0),
        "copies": copies,
    }
    return with_counts.withColumns(derived_columns).drop("records", "extensions")


def prepare_extract(
    portfolio: DataFrame, subscriptions: DataFrame, settings: Settings
) -> DataFrame:
    """Return the deduplicated extract with nulls filled and year ends replaced by deadlines.

    The registry only adds duplicate rows to the extract, so it is not read.
    """
    deduplicated = _select_report_columns(served_today(portfolio, settings)).distinct()
    has_extension = col("has_extension")
    extended = has_extension if settings.extension_policy == "flagged" else None
    return (
        with_extension(deduplicated, subscriptions)
        .withColumn("next_fye_to_file", next_deadline(extended))
        .withColumn("eot_extension", _extension_name(has_extension))
        .drop("has_extension")
        .transform(fill_by_type)
    )


def portfolio_extract(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return today's raw warehouse extract for all staff groups, before any cleaning."""
    settings = settings or Settings()
    tables = [
        read_table(spark, source, t) for t in ("portfolio", "registry", "subscriptions")
    ]
    return extract(*tables, settings)


def portfolio_prepared(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Load the extract, deduplicate it, fill nulls and replace year ends with filing deadlines."""
    settings = settings or Settings()
    portfolio = read_table(spark, source, "portfolio")
    return prepare_extract(
        portfolio, read_table(spark, source, "subscriptions"), settings
    )


def portfolio_clean_by_type(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the full snapshot history, drop company IDs and fill nulls by data type."""
    load_key = ["companyid", "day", "loaded_at"]
    return clean_by_type(
        read_table(spark, source, "portfolio"), drop=["companyid"], screen_by=load_key
    )


def extension_flags(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Flag and count the active filing extensions of each company in today's snapshot."""
    settings = settings or Settings()
    snapshot = read_table(spark, source, "portfolio").where(
        col("day") == settings.as_of
    )
    counts = (
        live_extensions(read_table(spark, source, "subscriptions"))
        .groupBy("company_id")
        .agg(count_distinct("subscription_id").alias("held"))
    )
    companies = snapshot.select(company_id()).distinct()
    return companies.join(counts, "company_id", "left").select(
        "company_id",
        or_zero("held").alias("live_extensions"),
        isnotnull("held").alias("has_extension"),
    )


def filing_deadlines(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return each company's next filing deadline under both extension policies."""
    settings = settings or Settings()
    year_end = parse_date(col("next_fye_to_file")).alias("year_end")
    companies = companies_on(
        read_table(spark, source, "portfolio"), settings.as_of, year_end
    )
    return with_extension(
        companies, read_table(spark, source, "subscriptions")
    ).withColumns(
        {
            "deadline_always": filing_deadline(col("year_end")),
            "deadline_flagged": filing_deadline(col("year_end"), col("has_extension")),
        }
    )


def _select_report_columns(portfolio: DataFrame) -> DataFrame:
    return portfolio.select(
        "staff_grouping",
        col("companyname").alias("company_name"),
        company_id(),
        "uen",
        labels.plan_label().alias("plan"),
        "next_fye_to_file",
        accountant(),
        labels.software_name().alias("accounting_clients_software"),
        col("r_max_createdat").alias("latest_created_receipt_date"),
        col("bsm_createdat").alias("latest_bank_statement_bsm_date"),
        reported_stock("firmbooks").alias("unreconciled_statements_firmbooks"),
        reported_stock("xero").alias("unreconciled_statements_xero"),
    )


def _extension_name(has_extension: Column) -> Column:
    return when(has_extension, terms.EXTENSION_SERVICE)
