import os
from pathlib import Path

import pytest

from tests.llm.support import DOCUMENTS_SCHEMA, table


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of the tokenizer files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def folder_with(spark, tmp_path):
    """Provide a helper that writes a table to the test's data folder and returns that folder."""

    def write_table(rows, name="documents", schema=DOCUMENTS_SCHEMA) -> str:
        table(spark, rows, schema).write.parquet(
            str(tmp_path / "tables" / f"{name}.parquet")
        )
        return str(tmp_path / "tables")

    return write_table
