"""Tests that word-by-word encoding produces the same token IDs as encoding the full text."""

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from shelflake.llm import tokenization
from shelflake.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from shelflake.llm.tokenization import Vocabulary
from tests.llm.corpus import reference_token_ids, generate_text

TEXT_FRAGMENTS = [
    *" \n\r\t\x0b\x1c\x85\xa0\u2003\u3000.,'aZ1é\u0301Σ😀",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


def encode(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    ids, offsets = vocabulary.encode(pa.array(["skipped", *texts])[1:])
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_encoding_matches_reference_tokenizer(name):
    vocabulary = Vocabulary.load(name, end_id=1)
    tokenizer = Tokenizer.from_str(vocabulary.definition)

    @settings(max_examples=300, deadline=None, derandomize=True, database=None)
    @given(st.lists(TEXTS, max_size=6))
    @example(["a\n\n<|endoftext|>  b"])
    def assert_ids_match(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]
        assert encode(vocabulary, texts) == expected

    assert_ids_match()
    assert tokenization._get_encoder(vocabulary)._by_words


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenization, "_MAX_REMEMBERED_WORDS", 150)
    vocabulary = Vocabulary.load(BYTE_TOKENIZER)
    texts = [generate_text(seed % 3, 100) for seed in range(6)]
    assert [encode(vocabulary, [text])[0] for text in texts] == reference_token_ids(
        BYTE_TOKENIZER, texts
    )
    assert len(tokenization._get_encoder(vocabulary)._remembered) <= 150


def test_special_tokens_can_be_encoded_as_plain_text():
    assert (
        50256
        not in encode(
            Vocabulary.load(BYTE_TOKENIZER, special_as_text=True), ["<|endoftext|>"]
        )[0]
    )


def test_falls_back_to_full_text_when_tokenizer_merges_across_words():
    tokenizer = Tokenizer(models.BPE({"e": 0, " ": 1, "t": 2, "e ": 3}, [("e", " ")]))
    assert encode(Vocabulary(tokenizer.to_str()), ["e t", "", "t"]) == [[3, 2], [], [2]]
