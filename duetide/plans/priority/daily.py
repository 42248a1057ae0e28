"""Daily pipeline that publishes the export, prompts and response together with an audit report."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, isnull, length, lit

from duetide.config import Settings
from duetide.functions.labels import translate
from duetide.functions.measures import or_zero
from duetide.plans.chat.export import (
    EXPORT_FOLDER,
    csv_fields,
    read_group_csv,
    write_group_csv,
)
from duetide.plans.chat.prompts import (
    BATCH_SIZE,
    DEFAULT_CONFIG,
    build_prompts,
    load_prompt_config,
)
from duetide.plans.portfolio.extract import extract_with_counts, prepare_extract
from duetide.plans.priority.lists import GROUP, priority_list
from duetide.plans.priority.response import (
    RESPONSE_FILE,
    read_response,
    render_response,
)
from duetide.sources.outputs import job_output
from duetide.sources.scratch import materialize
from duetide.sources.tables import read_table


def daily_run(
    spark: SparkSession,
    source: str,
    settings: Settings | None = None,
    output: str | None = None,
    config_name: str = DEFAULT_CONFIG,
    batch_size: int = BATCH_SIZE,
    config_file: str | None = None,
) -> DataFrame:
    """Publish today's export, prompts and response together, and return an audit report.

    The report has one row per staff group, with output counts read back from the written files. A
    missing column, an invalid prompt config or any later failure leaves previous outputs in place.
    """
    settings = settings or Settings()
    config = load_prompt_config(spark, source, config_name, config_file)
    portfolio, registry, subscriptions = (
        read_table(spark, source, name)
        for name in ("portfolio", "registry", "subscriptions")
    )
    prepared = materialize(
        prepare_extract(portfolio, subscriptions, settings), "prepared"
    )
    prompts = build_prompts(prepared, config, settings.as_of, batch_size).drop(
        "company_ids"
    )
    folder = job_output(spark, output, "daily_run")
    with folder.update() as update:
        write_group_csv(prepared, update.path(EXPORT_FOLDER))
        update.text(
            RESPONSE_FILE,
            render_response(priority_list(spark, source, settings), settings),
        )
        counts = [
            spark.range(1).select(
                explode(lit(list(settings.staff_groups))).alias(*GROUP)
            ),
            _source_counts(
                extract_with_counts(portfolio, registry, subscriptions, settings)
            ),
            _export_counts(
                read_group_csv(spark, update.path(EXPORT_FOLDER), csv_fields(prepared)),
                settings,
            ),
            _prompt_counts(update.table("prompts", prompts)),
            _response_counts(
                read_response(spark, update.path(RESPONSE_FILE)), settings
            ),
        ]
        unioned = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), counts
        )
        totals = [
            or_zero(F.sum(name)).alias(name) for name in unioned.drop(*GROUP).columns
        ]
        report = update.table("report", unioned.groupBy(*GROUP).agg(*totals))
    return folder.read("report", report.schema)


def _source_counts(extract: DataFrame) -> DataFrame:
    return extract.groupBy(*GROUP).agg(
        count("*").alias("snapshot_rows"), F.sum("copies").alias("extracted_rows")
    )


def _export_counts(records: DataFrame, settings: Settings) -> DataFrame:
    companies = records.groupBy(*GROUP, "company_id").agg(
        count("*").alias("records"),
        F.max(col("next_fye_to_file").cast("date")).alias("deadline"),
    )
    return companies.groupBy(*GROUP).agg(
        F.sum("records").alias("exported_records"),
        count("*").alias("companies"),
        count_if(col("deadline") >= settings.as_of).alias("open_companies"),
        count_if(col("deadline") < settings.as_of).alias("past_companies"),
        count_if(isnull("deadline")).alias("undated_companies"),
    )


def _prompt_counts(prompts: DataFrame) -> DataFrame:
    return prompts.groupBy(*GROUP).agg(
        count("*").alias("batches"), F.sum(length("prompt")).alias("prompt_chars")
    )


def _response_counts(entries: DataFrame, settings: Settings) -> DataFrame:
    group = translate(
        col("frame"), {frame: group for group, frame in settings.frames.items()}
    )
    return entries.groupBy(group.alias(*GROUP)).agg(count("*").alias("listed"))
