"""Tests that vectorized tokenization matches tokenizing each text individually."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyferry.llm.words import TokenizedTexts
from tests.llm.corpus import ascii_lower, runs, tokenize

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAb\x00é  \n\t", max_size=60), max_size=6
)
fast_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@fast_settings
@given(TEXTS_STRATEGY)
def test_tokens_and_hashes_match_reference_tokenizer(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()), lower=True)
    tokens_per_text = [tokenize(ascii_lower(text)) for text in texts]
    all_tokens = [token for tokens in tokens_per_text for token in tokens]
    assert tokenized.counts.tolist() == list(map(len, tokens_per_text))
    assert (
        tokenized.strings(
            np.arange(len(all_tokens)), np.zeros(len(all_tokens), bool)
        ).to_pylist()
        == all_tokens
    )
    assert tokenized.spaced()[0].decode() == " ".join(["", *all_tokens, ""])
    assert (
        len(set(zip(all_tokens, tokenized.hashes)))
        == len(set(all_tokens))
        == len(set(tokenized.hashes))
    )


@fast_settings
@given(st.lists(st.lists(st.sampled_from("ab"), max_size=30), max_size=4))
def test_winnowing_selects_same_fingerprint_for_equal_windows(tokens_per_text):
    tokenized = TokenizedTexts(pa.array(map(" ".join, tokens_per_text), pa.string()))
    positions, hashes = tokenized.winnow(5, 2)
    windows = [window for tokens in tokens_per_text for window in runs(tokens, 5)]
    offsets = positions - tokenized.windows(5)
    assert set(offsets) <= {0, 1, 2, 3}
    assert len(set(zip(windows, offsets, hashes, strict=True))) == len(set(windows))
