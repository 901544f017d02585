"""Encode text as token ids using a tokenizer file from the `tokenizers` library.

Most words in a corpus are repeats, so texts are pre-split at boundaries where the tokenizer would split them
anyway. Only words missing from the worker's cache are passed to the tokenizer.
"""

import os
import string
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelflake.llm.workers import unflatten_bytes, flatten_bytes

# Binary columns always store token ids as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Limit each worker's word cache to about 60 MB.
_MAX_REMEMBERED_WORDS = 340_000
_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_CALL = 2048

_BLANK, _NEVER_BLANK, _LETTER, _STOP = 1, 2, 4, 8
# ASCII whitespace and separators, plus the UTF-8 lead bytes of all other Unicode whitespace.
_WHITESPACE_LEAD_BYTES = (
    string.whitespace.encode() + b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"
)
# All triples of these parts form a probe text that detects whether a tokenizer merges across word boundaries.
_PROBE_PARTS = (
    "the",
    "Été",
    "12",
    ".",
    ",",
    "'s",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\u00a0",
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and optional end-of-document token id, serialized to the executors with the tasks.

    Special token strings in the text are encoded as special tokens unless `special_as_text` is set.
    """

    definition: str = field(repr=False)
    end_id: int | None = None
    special_as_text: bool = False

    @classmethod
    def load(cls, name: str, directory: str | None = None, **options) -> "Vocabulary":
        """Load a tokenizer file from `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            ),
            **options,
        )

    def id_bytes(self) -> int:
        """Return the number of bytes needed to store the largest token id."""
        return max(
            1,
            (max(_get_encoder(self).largest_id, self.end_id or 0).bit_length() + 7)
            // 8,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, and each text's start offset followed by the total token count."""
        ids, offsets = _get_encoder(self).encode(texts)
        if self.end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _WordEncoder:
    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = vocabulary.special_as_text
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._remembered: dict[bytes, bytes] = {}
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._byte_kinds = _byte_kinds(added_tokens)
        samples = chain(
            product(_PROBE_PARTS, repeat=3),
            product(("a", "\n\n", "  "), added_tokens, ("a", "  a")),
        )
        probe = "".join(chain.from_iterable(samples)).encode()
        self._by_words = True
        self._by_words = (
            self.encode(pa.array([probe]))[0].tobytes() == self._tokenize([probe])[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        boundaries = (
            _find_word_boundaries(data, offsets, self._byte_kinds)
            if self._by_words
            else np.unique(offsets)
        )
        words = unflatten_bytes(data, boundaries).dictionary_encode()
        distinct_encodings = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, word_offsets = flatten_bytes(
            pa.array(distinct_encodings, pa.large_binary()).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            word_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        cache = self._remembered
        encodings = list(map(cache.get, words))
        miss_indices = [i for i, ids in enumerate(encodings) if ids is None]
        # Evict the newest entries first (LIFO), since frequent words tend to be cached early.
        for _ in range(
            min(len(cache), len(cache) + len(miss_indices) - _MAX_REMEMBERED_WORDS)
        ):
            cache.popitem()
        for start in range(0, len(miss_indices), _WORDS_PER_CALL):
            batch_indices = miss_indices[start : start + _WORDS_PER_CALL]
            for i, ids in zip(
                batch_indices, self._tokenize([words[i] for i in batch_indices])
            ):
                encodings[i] = ids
                if len(words[i]) <= _MAX_CACHED_WORD_BYTES:
                    cache[words[i]] = ids
        return encodings

    def _tokenize(self, words: list[bytes]) -> list[bytes]:
        texts = [word.decode(errors="replace") for word in words]
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        offsets = np.cumsum([0, *map(len, id_lists)]) * ID_TYPE.itemsize
        ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
        return unflatten_bytes(ids, offsets).to_numpy(zero_copy_only=False).tolist()


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _WordEncoder:
    # Disable tokenizer parallelism by default because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _WordEncoder(vocabulary)


def _byte_kinds(added_tokens: list[str]) -> bytes:
    """Build a lookup table of character class flags for each byte value.

    Whitespace before an added token ends a text segment, so its last character must not be split off.
    """
    no_split_lead_bytes = _WHITESPACE_LEAD_BYTES + b"".join(
        token.encode()[:1] for token in added_tokens
    )
    return bytes(
        _BLANK * (chr(byte) in string.whitespace)
        | _NEVER_BLANK * (byte not in no_split_lead_bytes)
        | _LETTER * (chr(byte) in string.ascii_letters)
        | _STOP * (chr(byte) in ".,")
        for byte in range(256)
    )


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, byte_flags: bytes
) -> np.ndarray:
    """Return the byte offsets at which to split the texts into words.

    Splits fall between texts, before the last character of a whitespace run, and between a letter and a period
    or comma.
    """
    flags = np.frombuffer(data.tobytes().translate(byte_flags), np.uint8)
    current_flags, next_flags = flags[:-1], flags[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (current_flags & _BLANK > 0) & (next_flags & _NEVER_BLANK > 0)
    is_boundary[1:-1] |= (current_flags & _LETTER > 0) & (next_flags & _STOP > 0)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
