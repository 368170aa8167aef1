import os

import pytest
from tokenizers import Tokenizer

from millrace.llm.bpe import DEFAULT_VOCABULARY, ByteBpe


@pytest.fixture(scope="session")
def tokenizer() -> ByteBpe:
    return ByteBpe.load()


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    """Reference tokenizer from the ``tokenizers`` library, loaded with the same vocabulary."""
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}")
