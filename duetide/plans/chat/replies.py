"""Parse raw chat model replies. Malformed replies are quarantined without failing the job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    concat_ws,
    format_string,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode_outer,
    regexp_replace,
    try_variant_get,
    when,
)

from duetide.config import Settings
from duetide.functions.json_values import (
    object_type,
    quote_long_integers,
    string_or_digits,
    with_parsed_json,
)
from duetide.functions.text import unfence
from duetide.plans.priority.response import ENTRY_MEMBERS, LIST_MEMBER
from duetide.sources.outputs import job_output
from duetide.sources.scratch import materialize
from duetide.sources.tables import conform_to_schema, read_table


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse the ``reply`` column of a batch or streaming DataFrame, adding these columns:

    * ``cleaned``: the text without its surrounding whitespace and code fence.
    * ``outcome``: ``list`` for a JSON object with the expected array, ``other`` for any other JSON
      value, and ``invalid`` for everything else.
    * ``elements``: that array with the entry fields of each object, and null for non-objects.
    """
    cleaned = replies.withColumn("cleaned", unfence(col("reply")))
    quoted = cleaned.withColumn("_json", quote_long_integers(col("cleaned")))
    parsed = with_parsed_json(quoted, "_json", "document").drop("_json")
    elements = try_variant_get(
        "document", f"$.{LIST_MEMBER}", f"array<{object_type(ENTRY_MEMBERS)}>"
    )
    outcome = (
        when(isnull("document"), "invalid")
        .when(isnull("elements"), "other")
        .otherwise("list")
    )
    return (
        parsed.withColumn("elements", elements)
        .withColumn("outcome", outcome)
        .drop("document")
    )


def explode_entries(parsed: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode replies into one row per object, with its 1-based array position as ``entry_no``."""
    # posexplode_outer stops Spark from inferring a non-empty filter that would reparse each reply.
    elements = parsed.select(
        *keep, posexplode_outer("elements").alias("index", "element")
    )
    return elements.where(isnotnull("element")).select(
        *keep,
        (col("index") + 1).cast("bigint").alias("entry_no"),
        *[
            string_or_digits(col("element")[field]).alias(field)
            for field in ENTRY_MEMBERS
        ],
    )


def read_raw_replies(
    spark: SparkSession, source: str, replies_table: str | None = None
) -> DataFrame:
    """Read replies from the Parquet path ``replies_table`` if given, otherwise from the source."""
    if replies_table is None:
        return read_table(spark, source, "replies")
    return conform_to_schema(spark.read.parquet(replies_table), "replies")


def read_replies(
    spark: SparkSession, source: str, replies_table: str | None = None
) -> DataFrame:
    """Read the stored replies, deduplicate them by ``reply_id`` and parse them."""
    return parse_replies(
        read_raw_replies(spark, source, replies_table).dropDuplicates(["reply_id"])
    )


def reply_documents(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    replies_table: str | None = None,
) -> DataFrame:
    """Strip code fences, classify each reply, and quarantine invalid ones with their raw text."""
    sink = job_output(spark, output, "reply_documents")
    id_cols = ["reply_id", "run_id", "staff_grouping"]
    is_invalid = col("outcome") == "invalid"
    documents = read_replies(spark, source, replies_table).select(
        *id_cols,
        "cleaned",
        "outcome",
        array_size("elements").cast("bigint").alias("entry_count"),
        when(is_invalid, col("reply")).alias("reply"),
    )
    with sink.update() as update:
        invalid = update.table("documents", documents).where(is_invalid)
        update.table("invalid", invalid.select(*id_cols, "reply"))
    return sink.read("documents", documents.schema).drop("reply")


def reply_entries(
    spark: SparkSession, source: str, replies_table: str | None = None
) -> DataFrame:
    """Return one row for each company recommended in a reply."""
    metadata_cols = ["run_id", "day", "staff_grouping"]
    entries = explode_entries(
        read_replies(spark, source, replies_table), ["reply_id", *metadata_cols]
    )
    return entries.select("reply_id", "entry_no", *metadata_cols, *ENTRY_MEMBERS)


def build_run_responses(replies: DataFrame, settings: Settings) -> DataFrame:
    """Build each run's response from the latest valid JSON reply for each staff group.

    Uses a single aggregation with one column per group, so no separate deduplication is needed.
    """
    parsed = parse_replies(replies).select(
        "run_id",
        "day",
        "staff_grouping",
        "cleaned",
        when(col("outcome") != "invalid", col("reply_id")).alias("readable_id"),
    )
    latest_reply_exprs = [
        max_by(
            "cleaned", when(col("staff_grouping") == group, col("readable_id"))
        ).alias(frame)
        for group, frame in settings.frames.items()
    ]
    frames = list(settings.frames.values())
    json_fields = [
        concat(lit(f'"{frame}":'), _remove_line_breaks(frame)) for frame in frames
    ]
    runs = parsed.groupBy("run_id").agg(F.min("day").alias("day"), *latest_reply_exprs)
    return runs.select(
        "run_id",
        "day",
        concat_ws(",", *[when(isnotnull(f), f) for f in frames]).alias("answered"),
        concat_ws(",", *[when(isnull(f), f) for f in frames]).alias("skipped"),
        concat(lit("{"), concat_ws(",", *json_fields), lit("}")).alias("response"),
    )


def reply_run_responses(
    spark: SparkSession,
    source: str,
    settings: Settings | None = None,
    output: str | None = None,
    replies_table: str | None = None,
) -> DataFrame:
    """Assemble each run's response from its replies and write the results as JSON Lines."""
    settings = settings or Settings()
    runs = materialize(
        build_run_responses(read_raw_replies(spark, source, replies_table), settings),
        "runs",
    )
    document = format_string(
        '{"run_id":%d,"day":"%s","response":%s}',
        "run_id",
        col("day").cast("string"),
        "response",
    )
    with job_output(spark, output, "reply_run_responses").update() as update:
        runs.select(document).write.text(update.path("responses"))
    return runs


def _remove_line_breaks(json_col: str) -> Column:
    """Remove raw line breaks. This is safe because valid JSON only has them between tokens."""
    return regexp_replace(json_col, r"[\r\n][\r\n\t ]*", "")
