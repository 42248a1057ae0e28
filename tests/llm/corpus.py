"""Small corpora for the tests. Every text here is made up."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "  Leading and trailing  \n",
    "no break spaces　are\x85not\x1cASCII\x00white",
    "ÉCOLE École école İstanbul ΟΔΟΣ straße é ́x",
    "漢字かな 한국어 🙂🙂 👩‍👩‍👧 � \U0010ffff",
    "it's we'll THEY'RE 'd ''s 12345 3.14 ½ x²",
    "<|endoftext|> a<|startoftext|>b",
    "line\r\nline\r\n\n\nline\n \n \n#*$%&|<>",
    "a" * 3000,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def random_text(seed: int, length: int, vocabulary: int = 5000) -> str:
    chance = random.Random(seed)
    return " ".join(f"w{chance.randrange(vocabulary):x}" for _ in range(length))


def create_documents(session: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return session.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    """``rows`` with columns whose names an operator uses too, and one that is hard to quote."""
    return rows.select("*", *[lit("extra").alias(name) for name in (*names, "a.b c")])


def read_sample_texts(sample: str) -> dict[int, str]:
    table = pq.read_table(f"{sample}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def assert_no_python_or_cross_join(result: DataFrame) -> None:
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plan)
