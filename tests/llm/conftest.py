"""Document fixtures covering every edge case that the corpus operators support."""

import os

import pytest

from formbook.llm.queries import tokenizer_file
from tests.llm.corpus import EDGE_CASE_SCHEMA, edge_case_rows
from tests.support import make_table


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_table(spark, edge_case_rows(), EDGE_CASE_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_table(spark, [], EDGE_CASE_SCHEMA)


@pytest.fixture(scope="session")
def vocabulary_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of vocabulary files", pytrace=False
        )
    return tokenizer_file
