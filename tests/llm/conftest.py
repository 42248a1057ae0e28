import os

import pytest
from pyspark.sql import SparkSession

from duetide.llm.runtime import prepare_session
from tests.support import CLUSTER_LIKE_CONF


@pytest.fixture(scope="session")
def session(spark) -> SparkSession:
    """An isolated SparkSession configured to partition small tables like large ones."""
    isolated_session = spark.newSession()
    for key, value in (
        CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "3"}
    ).items():
        isolated_session.conf.set(key, value)
    prepare_session(isolated_session)
    return isolated_session


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of vocabularies")
    return os.environ["TOKENIZER_DIR"]
