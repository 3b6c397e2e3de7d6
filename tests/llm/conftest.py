import pyarrow.parquet as pq
import pytest

from tests.comparing import to_tuples
from tests.llm.corpus import Rows


@pytest.fixture(scope="session")
def corpus_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def corpus_rows(corpus_dir) -> Rows:
    return to_tuples(
        pq.read_table(f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"])
    )
