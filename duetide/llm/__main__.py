"""Command-line interface: ``python -m duetide.llm QUERY --source FOLDER --save FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from duetide.llm import queries
from duetide.session import build_session
from duetide.sources.outputs import Output

QUERIES = (
    queries.repetition_report,
    queries.near_duplicates,
    queries.substring_removals,
    queries.pseudonymized_documents,
    queries.language_model_scores,
    queries.source_mix,
    queries.chat_transcripts,
    queries.byte_bpe_round_trip,
    queries.token_file_index,
    queries.nearest_embeddings,
)

_OPTIONS = {
    "output": "new folder for the token files; default: scratch space",
    "tokenizer_dir": "folder of vocabularies; default: the one in TOKENIZER_DIR",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "duetide.llm", description="Apply an operator to a corpus."
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--source", required=True, help="folder of source tables"
        )
        subparser.add_argument("--save", required=True, help="folder for the result")
        subparser.add_argument(
            "--master", help="Spark master, if not set by spark-submit"
        )
        for name, help_text in _OPTIONS.items():
            if name in inspect.signature(query).parameters:
                subparser.add_argument(f"--{name.replace('_', '-')}", help=help_text)
    return parser


def run_query(spark: SparkSession, options: argparse.Namespace) -> str:
    """Write the query result as Parquet, replacing any previous output, and return its path."""
    query_kwargs = {
        name: getattr(options, name) for name in _OPTIONS if name in options
    }
    result_df = options.query(spark, options.source, **query_kwargs)
    output = Output(spark, options.save)
    name = options.query.__name__
    with output.update() as update:
        update.table(name, result_df)
    return output.path(name)


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    spark = build_session(options.master)
    try:
        print(run_query(spark, options))
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
