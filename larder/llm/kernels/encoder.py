"""Batch text encoding with the Hugging Face `tokenizers` library."""

import json
import os
import re
from collections.abc import Callable
from itertools import chain
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from larder.llm.kernels.batches import to_list_array

ID_TYPE = np.dtype("<u4")

# Configuration of a tokenizer that lowercases text and encodes each run of letters independently.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin-1 letters, which are already NFC-normalised and lowercase to a single character.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))

# ASCII punctuation that starts neither a contraction nor a special token.
_PUNCTUATION = punctuation.replace("'", "").replace("<", "")
_PLAIN_WORD_PATTERN = (
    f"^[{re.escape(_PUNCTUATION)}]*[{_LETTERS}]+[{re.escape(_PUNCTUATION)}]*$"
)

# The byte-level alphabet remaps bytes 0x80 to 0xA0 and 0xAD; the others map to Latin-1.
_UNPRINTABLE = [*range(0x80, 0xA1), 0xAD]
_BYTE_CHARACTERS = np.arange(256, dtype="<u2")
_BYTE_CHARACTERS[_UNPRINTABLE] = 0x122 + np.arange(len(_UNPRINTABLE))

_MAX_REMEMBERED_WORDS = 400_000


class Encoder:
    """Encodes texts to token ids, exactly as the tokenizer would without adding special tokens.

    If the tokenizer is known to encode words independently, each distinct word is encoded once and
    cached, which is about ten times as fast. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ends_word = _word_end_mask(json.loads(tokenizer_json))
        if self._ends_word is not None and hasattr(
            self._tokenizer.model, "_resize_cache"
        ):
            # Words are cached here, so disable the model's own cache, which would outlive it.
            self._tokenizer.model._resize_cache(0)
        self._model_alone = Tokenizer(self._tokenizer.model)
        self._model_alone.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self._letter_ids = _WordCache()
        self._other_ids = _WordCache()

    def __call__(self, texts: pa.Array) -> pa.BinaryArray:
        """Return each text's token ids as packed `ID_TYPE` bytes, treating nulls as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        if self._ends_word is None:
            return self._encode_texts(texts)

        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        distinct_words = dict_encoded.dictionary
        is_plain = pc.match_substring_regex(distinct_words, _PLAIN_WORD_PATTERN)
        plain_words = pc.if_else(is_plain, distinct_words, "")
        leading_punct = pc.utf8_rtrim(
            pc.ascii_rtrim(plain_words, _PUNCTUATION), _LETTERS
        )
        letters = pc.utf8_lower(pc.ascii_trim(plain_words, _PUNCTUATION))
        trailing_punct = pc.utf8_ltrim(
            pc.ascii_ltrim(plain_words, _PUNCTUATION), _LETTERS
        )
        ids = pc.binary_join_element_wise(
            self._other_ids.recall(leading_punct, self._encode_texts),
            self._letter_ids.recall(letters, self._encode_letters),
            self._other_ids.recall(
                pc.if_else(is_plain, trailing_punct, distinct_words), self._encode_texts
            ),
            b"",
        )
        return pc.binary_join(
            to_list_array(ids.take(dict_encoded.indices), words.offsets), b""
        )

    def _encode_texts(self, texts: pa.Array) -> pa.BinaryArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array(
            (np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings),
            pa.binary(),
        )

    def _encode_letters(self, words: pa.Array) -> pa.BinaryArray:
        """Batch-encode runs of lowercase letters, splitting the ids at end-of-word tokens."""
        lines = pc.binary_join(
            to_list_array(words, [*range(0, len(words), 256), len(words)]), " "
        )
        byte_level_lines = (
            _BYTE_CHARACTERS[np.frombuffer(line.as_buffer(), np.uint8)]
            for line in lines
        )
        encodings = self._model_alone.encode_batch_fast(
            [line.tobytes().decode("utf-16-le") for line in byte_level_lines],
            add_special_tokens=False,
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        offsets = (
            np.flatnonzero(np.append(True, self._ends_word[ids])) * ID_TYPE.itemsize
        )
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)


class _WordCache:
    """A bounded cache of token ids for the first words seen, which tend to be the most frequent."""

    def __init__(self):
        self._words = pa.array([""])
        self._ids = pa.array([b""])

    def recall(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.BinaryArray:
        """Return the token ids of `words`, passing each distinct cache miss to `encode` once."""
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, encode(dict_encoded.dictionary[len(self._words) :])]
        )
        result = ids.take(dict_encoded.indices[len(self._words) :])
        self._words = dict_encoded.dictionary[:_MAX_REMEMBERED_WORDS]
        self._ids = ids[:_MAX_REMEMBERED_WORDS]
        return result


def _word_end_mask(config: dict) -> np.ndarray | None:
    """Return a mask of end-of-word token ids, or None if words may not encode independently."""
    suffix = config["model"].get("end_of_word_suffix")
    added_tokens = [token["content"] for token in config["added_tokens"]]
    if not (
        suffix
        and not config["model"].get("dropout")
        and (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and all(
            token.startswith("<") and token.split() == [token] for token in added_tokens
        )
    ):
        return None
    vocabulary = config["model"]["vocab"]
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    ends_word[
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)]
    ] = True
    return ends_word
