from __future__ import annotations

import pytest

from kerbstone.llm.queries import (
    PACKING_TOKENIZER,
    STORAGE_TOKENIZER,
    resolve_tokenizer_path,
)


@pytest.fixture(scope="session")
def word_vocabulary() -> str:
    return resolve_tokenizer_path(STORAGE_TOKENIZER)


@pytest.fixture(scope="session")
def byte_vocabulary() -> str:
    return resolve_tokenizer_path(PACKING_TOKENIZER)
