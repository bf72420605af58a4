import os
from pathlib import Path

import pytest

from lendwatch.llm.bpe import Tokenizer
from lendwatch.llm.queries import RANK_FILE


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_rank_file(Path(os.environ["TOKENIZER_DIR"], RANK_FILE))


@pytest.fixture
def no_broadcasts(settings) -> None:
    """Disable automatic broadcasts so that size-aware joins take the large-table code path."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
