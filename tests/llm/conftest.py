import os

import pytest

from namelink.llm.bpe import read_ranks


@pytest.fixture(scope="session")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_ranks()
