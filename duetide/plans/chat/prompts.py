"""Render the stored prompt template with each staff group's CSV data, batched to fit the model."""

import json
from dataclasses import dataclass
from datetime import date
from string import Formatter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_list,
    concat,
    count,
    lit,
    sort_array,
    struct,
)

from duetide.config import Settings
from duetide.operators.ranking import add_row_number_low_cardinality
from duetide.plans.chat.export import csv_fields, csv_record
from duetide.plans.portfolio.extract import portfolio_prepared
from duetide.sources import files
from duetide.sources.tables import read_table

DEFAULT_CONFIG = "default"
BATCH_SIZE = 100
TEMPLATE_PLACEHOLDERS = ("today_date", "json_format", "csv_data")


class PromptConfigError(ValueError):
    """The stored prompt configuration is missing or invalid."""


@dataclass(frozen=True)
class PromptConfig:
    """A template with ``{name}`` placeholders and the response format as single-line JSON."""

    template: str
    json_format: str

    def __post_init__(self) -> None:
        try:
            segments = list(Formatter().parse(self.template))
        except ValueError as error:
            raise PromptConfigError(
                f"the template has unbalanced braces: {error}"
            ) from error
        for _, placeholder, format_spec, conversion in segments:
            if placeholder is not None and (
                placeholder not in TEMPLATE_PLACEHOLDERS or format_spec or conversion
            ):
                raise PromptConfigError(
                    f"unknown slot {{{placeholder}}}; the plain slots are {TEMPLATE_PLACEHOLDERS}"
                )

    @classmethod
    def from_json(cls, text: str) -> "PromptConfig":
        try:
            document = json.loads(text)
        except ValueError as error:
            raise PromptConfigError(
                f"the prompt config is not readable JSON: {error}"
            ) from error
        for key in ("static_prompts", "json_format"):
            if not isinstance(document, dict) or key not in document:
                raise PromptConfigError(f"the prompt config lacks the member {key}")
        if not isinstance(document["static_prompts"], str):
            raise PromptConfigError("the member static_prompts must be text")
        return cls(document["static_prompts"], json.dumps(document["json_format"]))

    def fill(self, today: date, csv_data: Column) -> Column:
        """Render the prompt by concatenation, so braces in inserted text are never expanded."""
        values = {
            "today_date": lit(today.isoformat()),
            "json_format": lit(self.json_format),
            "csv_data": csv_data,
        }
        segments = []
        for text, placeholder, *_ in Formatter().parse(self.template):
            segments.append(lit(text))
            if placeholder:
                segments.append(values[placeholder])
        return concat(*segments)


def load_prompt_config(
    spark: SparkSession, source: str, config_name: str, config_file: str | None = None
) -> PromptConfig:
    """Load the JSON ``config_file`` if given, otherwise ``config_name`` from the source."""
    if config_file is None:
        return PromptConfig.from_json(read_stored_config(spark, source, config_name))
    if not files.exists(spark, config_file):
        raise PromptConfigError(f"there is no prompt config at {config_file}")
    return PromptConfig.from_json(files.read_text(spark, config_file))


def read_stored_config(spark: SparkSession, source: str, config_name: str) -> str:
    configs = read_table(spark, source, "prompt_configs")
    config_row = configs.where(col("config_name") == config_name).first()
    if config_row is None:
        raise PromptConfigError(f"there is no prompt config named {config_name!r}")
    return config_row.config_json


def build_prompts(
    prepared: DataFrame, config: PromptConfig, today: date, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Build one prompt per staff group and batch, collecting at most one batch into each row."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    fields = csv_fields(prepared)
    records = prepared.select(
        "staff_grouping", "company_id", csv_record(fields).alias("record")
    )
    order_cols = ["company_id", "record"]
    numbered = add_row_number_low_cardinality(
        records, ["staff_grouping"], order_cols, "record_no"
    )
    batch_no = call_function("div", col("record_no") - 1, lit(batch_size)) + 1
    sorted_records = sort_array(collect_list(struct("record_no", "record")))["record"]
    csv_data = concat(
        lit(",".join(fields) + "\n"), array_join(sorted_records, "\n"), lit("\n")
    )
    return numbered.groupBy("staff_grouping", batch_no.alias("batch_no")).agg(
        count("*").alias("record_count"),
        config.fill(today, csv_data).alias("prompt"),
        collect_list("company_id").alias("company_ids"),
    )


def group_prompts(
    spark: SparkSession,
    source: str,
    settings: Settings | None = None,
    config_name: str = DEFAULT_CONFIG,
    batch_size: int = BATCH_SIZE,
    config_file: str | None = None,
) -> DataFrame:
    """Build the ranking prompts for the as-of date. Each prepared row is in exactly one prompt."""
    settings = settings or Settings()
    config = load_prompt_config(spark, source, config_name, config_file)
    prepared = portfolio_prepared(spark, source, settings)
    return build_prompts(prepared, config, settings.as_of, batch_size).drop(
        "company_ids"
    )
