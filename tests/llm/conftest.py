"""Fixtures for the corpus operators."""

import pytest
import tiktoken

from tillstream.llm.bpe import read_ranks
from tillstream.llm.jobs import MULTILINGUAL_RANKS, tokenizer_file
from tillstream.llm.pieces import SPLIT_PATTERN


@pytest.fixture(scope="session")
def ranks():
    return read_ranks(tokenizer_file(MULTILINGUAL_RANKS))


@pytest.fixture(scope="session")
def tiktoken_ids(ranks):
    """Return a reference function that encodes text with tiktoken using the same merge ranks."""
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary
