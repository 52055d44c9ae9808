from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from larder.llm.kernels import encoder
from larder.llm.tokenization import tokenize, resolve_tokenizer_path
from tests.llm.support import read_sample_rows, reference_token_ids, random_text

TEXT_FRAGMENTS = [
    *"aZÉßÿ×İΣǰ̌́ \t\n\x0b\x1c\x85\xa0 .,!?'-1²語😀\x00",
    *("it's", "'RE", "<|endoftext|>", "<|ENDOFTEXT|>", "Word", "word.", "</w>"),
]


def encode_to_lists(encode, texts) -> list[list[int]]:
    encoded = encode(pa.array(texts, pa.string())).to_pylist()
    return [np.frombuffer(token_ids, encoder.ID_TYPE).tolist() for token_ids in encoded]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text("utf-8")
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    return (
        encoder.Encoder(tokenizer_json),
        lambda text: reference_tokenizer.encode(text, None, False, False).ids,
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        max_size=4,
    )
)
def test_encoder_matches_reference_on_arbitrary_text(encoders, texts):
    encode, reference_encode = encoders
    assert encode_to_lists(encode, texts) == [reference_encode(text) for text in texts]


def test_word_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    encode, reference_encode = encoders
    monkeypatch.setattr(encoder, "_MAX_REMEMBERED_WORDS", 100)
    texts = [text for (text,) in read_sample_rows("documents", "text")]
    actual = (
        encode_to_lists(encode, texts[:100])
        + encode_to_lists(encode, [None])
        + encode_to_lists(encode, texts[100:])
    )
    assert actual == [
        reference_encode(text) for text in [*texts[:100], "", *texts[100:]]
    ]


def test_invalid_utf8_bytes_are_replaced(spark):
    docs_df = spark.sql(
        f"select 1L as doc_id, concat('{random_text(1, 3)}', string(X'FF')) as text"
    )
    token_ids = (
        tokenize(docs_df, resolve_tokenizer_path("word_bpe_49k.json"), 7).first().ids
    )
    assert [np.frombuffer(token_ids, "<u4").tolist()] == reference_token_ids(
        [random_text(1, 3) + "�"], 7
    )
