"""Batch-encode text into token IDs using a tokenizer definition from the ``tokenizers`` library."""

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from shelfmargin.llm import ragged
from shelfmargin.llm.texts import Texts, is_alphanumeric

MAX_CACHE_SIZE = 1 << 20
_CHUNKS_PER_CALL = 256
_ID_LISTS = pa.list_(pa.uint32())
# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class BatchEncoder:
    """Caching encoder that produces the same IDs as the underlying tokenizer.

    Special tokens are not added, but any that appear literally in a text are encoded to their IDs.

    Byte-level BPE never merges across words, and most words repeat. For these tokenizers, text is split at guaranteed
    pre-tokenizer boundaries and only uncached chunks are tokenized. Texts containing an added token are tokenized
    without splitting.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._token_bytes = _token_lengths(self._tokenizer)
        self._forget()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and per-text offsets. Null texts produce no tokens."""
        column = column.fill_null("")
        skip_chunking = np.full(len(column), self._token_bytes is None)
        for added_token in [] if skip_chunking.all() else self._added:
            skip_chunking |= pc.match_substring_regex(
                column, re.escape(added_token)
            ).to_numpy(zero_copy_only=False)
        id_lists = pa.concat_arrays(
            [
                self._in_chunks(column.filter(~skip_chunking)),
                self._whole(column.filter(skip_chunking)),
            ]
        )
        id_lists = id_lists.take(np.argsort(np.argsort(skip_chunking, kind="stable")))
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy().astype(np.int64)

    def _whole(self, column: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            column.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LISTS)

    def _in_chunks(self, column: pa.Array) -> pa.ListArray:
        if not len(column):
            return pa.array([], _ID_LISTS)
        texts = Texts.of(column)
        split_points = _find_safe_split_points(texts)
        chunks = Texts(texts.data, split_points).to_arrow().dictionary_encode()
        id_lists = self._ids_of(chunks.dictionary).take(chunks.indices)
        return ragged.list_array(
            id_lists.offsets.to_numpy()[np.searchsorted(split_points, texts.offsets)],
            id_lists.values,
        )

    def _ids_of(self, chunks: pa.BinaryArray) -> pa.ListArray:
        if len(self._known) > MAX_CACHE_SIZE:
            self._forget()
        cache_indices = np.full(len(chunks) + 1, -1)
        cache_indices[
            pc.index_in(self._known, value_set=chunks).fill_null(-1).to_numpy()
        ] = np.arange(len(self._known))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._tokenize(chunks.take(misses))]
        )
        self._known = pa.concat_arrays([self._known, chunks.take(misses)])
        return self._known_ids.take(cache_indices[:-1])

    def _tokenize(self, chunks: pa.BinaryArray) -> pa.ListArray:
        words = chunks.cast(pa.string()).to_numpy(zero_copy_only=False)
        flat_ids = []
        for start in range(0, len(words), _CHUNKS_PER_CALL):
            batch = words[start : start + _CHUNKS_PER_CALL].tolist()
            flat_ids += self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(flat_ids, np.uint32)
        byte_offsets = ragged.lengths_to_offsets(self._token_bytes[ids])
        return ragged.list_array(
            np.searchsorted(byte_offsets, Texts.of(chunks).offsets), ids
        )

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.binary()), pa.array(
            [], _ID_LISTS
        )


def _token_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token by ID, or None if the tokenizer is not a plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    vocabulary = tokenizer.get_vocab()
    is_plain_bpe = (
        isinstance(tokenizer.model, BPE)
        and not (
            tokenizer.model.continuing_subword_prefix
            or tokenizer.model.end_of_word_suffix
        )
        and tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(char in vocabulary for char in pre_tokenizer.alphabet())
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    if not is_plain_bpe:
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return lengths


def _find_safe_split_points(texts: Texts) -> np.ndarray:
    """Return byte offsets where splitting does not change the tokenization.

    These fall between texts, before a word's leading space, and between an ASCII alphanumeric character and a
    following non-alphanumeric ASCII character.
    """
    data = texts.data
    alphanumeric = is_alphanumeric(data)
    non_whitespace = (data > ord(" ")) & np.all(
        [data != lead for lead in _MULTIBYTE_SPACE_LEAD_BYTES], axis=0
    )
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = alphanumeric[:-1] & ~alphanumeric[1:] & (data[1:] < 0x80)
    split_mask[:-2] |= (data[:-1] == ord(" ")) & non_whitespace[1:]
    split_mask[texts.offsets] = True
    return np.flatnonzero(split_mask)
