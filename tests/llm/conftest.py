import pytest

from reelsync.llm.bpe import Tokenizer
from reelsync.llm.corpus import DOCUMENTS
from reelsync.sources.tables import read_table
from tests.support import collect_records


@pytest.fixture(scope="session")
def tokenizer(spark) -> Tokenizer:
    return Tokenizer(spark)


@pytest.fixture(scope="session")
def sample_documents(spark, sample_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in collect_records(read_table(spark, sample_dir, DOCUMENTS))
    }
