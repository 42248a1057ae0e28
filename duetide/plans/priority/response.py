"""Serialize the priority lists to a single JSON document for the front end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    explode,
    from_json,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    to_json,
)

from duetide.config import Settings
from duetide.functions.labels import translate
from duetide.plans.priority.lists import priority_list
from duetide.sources.outputs import job_output

RESPONSE_FILE = "priority_response.json"

# Schema of one staff group's list, shared by the JSON response and chat model replies.
LIST_MEMBER = "priority_list"
ENTRY_MEMBERS = ("company_name", "priority", "priority_reason")
REPLY_SCHEMA = f"struct<{LIST_MEMBER}: array<struct<{', '.join(f'{m}: string' for m in ENTRY_MEMBERS)}>>>"


def render_response(priority_lists: DataFrame, settings: Settings) -> str:
    """Serialize the priority lists to a JSON string with one key per non-empty staff group.

    The output size is bounded by the configured number of staff groups and the list length.
    """
    entry = struct(*[col(field).cast("string").alias(field) for field in ENTRY_MEMBERS])
    sorted_entries = sort_array(collect_list(struct("priority", entry.alias("entry"))))[
        "entry"
    ]
    group_position = array_position(
        lit(list(settings.staff_groups)), col("staff_grouping")
    )
    grouped = priority_lists.groupBy("staff_grouping").agg(
        sorted_entries.alias(LIST_MEMBER)
    )
    map_entry = struct(
        translate(col("staff_grouping"), settings.frames), struct(LIST_MEMBER)
    )
    map_entries = sort_array(
        collect_list(struct(group_position, map_entry.alias("member")))
    )["member"]
    document = to_json(map_from_entries(map_entries), {"ignoreNullFields": "false"})
    return grouped.agg(document).first()[0]


def read_response(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON response at ``path`` and flatten it to one row per entry."""
    document = spark.read.text(path, wholetext=True)
    parsed = from_json("value", f"map<string, {REPLY_SCHEMA}>", {"mode": "FAILFAST"})
    return (
        document.select(explode(parsed).alias("frame", "list"))
        .select("frame", posexplode(col("list")[LIST_MEMBER]).alias("index", "entry"))
        .select("frame", (col("index") + 1).cast("bigint").alias("entry_no"), "entry.*")
    )


def priority_response(
    spark: SparkSession,
    source: str,
    settings: Settings | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write today's priority lists to one JSON file, then read it back and return its entries."""
    settings = settings or Settings()
    output_dir = job_output(spark, output, "priority_response")
    document = render_response(priority_list(spark, source, settings), settings)
    with output_dir.update() as update:
        update.text(RESPONSE_FILE, document)
    return read_response(spark, output_dir.path(RESPONSE_FILE))
