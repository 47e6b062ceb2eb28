import os

import pytest
from tokenizers import Tokenizer

from rollcall.llm import jobs
from tests.helpers import settings


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def vocabulary():
    return jobs.load_vocabulary()


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)
    )


@pytest.fixture
def stored(tmp_path):
    """Provide a function that writes DataFrames as Parquet tables and returns their directory."""

    def write_tables(**tables):
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_tables
