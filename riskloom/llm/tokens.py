"""Batch encoding of texts to token ids, at roughly the cost of tokenising each distinct word once."""

import json
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from riskloom.llm.arrays import to_byte_buffer, lengths_to_offsets, from_byte_buffer

TOKEN = np.dtype("<u4")

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

_REMEMBERED_WORDS = 400_000
_REMEMBERED_BYTES = 2**23
_WORDS_PER_CALL = 100


def _splits_on_whitespace(config: dict) -> bool:
    """Return whether tokens cover every input byte and never span a word and its trailing whitespace."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added = config.get("added_tokens") or []
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in added
        )
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that follow a character known not to be whitespace."""
    ends = (
        np.flatnonzero(((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20))
        + 1
    )
    is_end = np.zeros(len(data) + 1, bool)
    is_end[ends] = (data[ends - 1] < 0x80) | ~np.isin(data[ends - 2], _WIDE_SPACE_BYTES)
    return is_end


class Encoder:
    """Encode texts to the same ids as a `tokenizers` definition, without adding special tokens.

    If the tokenizer itself splits after every word, texts are split into words and only uncached words are
    tokenised. The cache keeps the first words seen, which include the frequent ones. Any other tokenizer
    receives whole texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._by_word = _splits_on_whitespace(json.loads(definition))
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])

    def _tokenise(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Tokenise words in chunks, concatenating them only where the tokenizer would split them again."""
        data, offsets = to_byte_buffer(words)
        is_boundary = ~_word_ends(data)[offsets]
        is_boundary[::_WORDS_PER_CALL] = True
        chunks = from_byte_buffer(data, offsets[is_boundary]).to_pylist()
        ids = np.fromiter(chain.from_iterable(map(self._tokenise, chunks)), TOKEN)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct `words`. The cache is the probe side, so it needs no hash table of its own."""
        positions = pc.index_in(self._words, words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._ids_of(new_words)
        ids = pa.concat_arrays([self._ids.filter(positions.is_valid()), new_ids])

        free_bytes = _REMEMBERED_BYTES - len(to_byte_buffer(self._words)[0])
        max_new_words = (
            np.searchsorted(to_byte_buffer(new_words)[1], free_bytes, "right") - 1
        )
        if num_to_cache := min(_REMEMBERED_WORDS - len(self._words), max_new_words):
            self._words = pa.concat_arrays([self._words, new_words[:num_to_cache]])
            self._ids = pa.concat_arrays([self._ids, new_ids[:num_to_cache]])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        if not self._by_word:
            return [np.array(self._tokenise(text), TOKEN) for text in texts.to_pylist()]
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = _word_ends(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = from_byte_buffer(data, boundaries).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return np.split(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets[1:-1])],
        )
