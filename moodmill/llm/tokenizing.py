"""Load pretrained tokenizers once per Python worker and encode Arrow arrays of texts."""

from __future__ import annotations

import base64
import os
import string
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from moodmill.functions.arrow import to_list_array
from moodmill.llm.texts import to_binary_array, sizes_to_offsets, flatten_bytes

# Pre-tokenization pattern for GPT-2 vocabularies. The group before ``\s+`` does not change any
# match; it consumes long whitespace runs in chunks to keep the regex engine's stack small.
GPT2_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)"
    r"|(?:\s{256}(?=\s\s))*+\s+(?!\S)|\s+"
)

# Word cache size. Together with a slice's new words, it stays below the 2^20 entries at which
# Arrow resizes its hash table.
_REMEMBERED_WORDS = 800_000
_WORDS_PER_CALL = 512


def broadcast_vocabulary(spark: SparkSession, file: str) -> Broadcast:
    """Broadcast a tokenizer file (a few MB). Relative paths resolve against ``$TOKENIZER_DIR``."""
    path = Path(os.environ.get("TOKENIZER_DIR", ""), file)
    return spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))


class OffsetEncoder:
    """A byte-level BPE encoder, built from a tiktoken rank file, that reports token offsets."""

    def __init__(self, rank_file_contents: str, pattern: str) -> None:
        lines = map(str.split, rank_file_contents.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text token counts, and each token's start and end in the concatenated texts.

        Offsets are in code points. A token that holds part of a character spans that character.
        """
        encode = self._encoding.encode_to_numpy
        token_ids = [encode(text, disallowed_special=()) for text in texts.to_pylist()]
        byte_offsets = sizes_to_offsets(self._token_bytes[np.concatenate(token_ids)])
        cumulative_chars = np.cumsum(
            flatten_bytes(texts)[0] >> 6 != 0b10, dtype=np.int32
        )
        starts = cumulative_chars[byte_offsets[:-1]] - 1
        ends = cumulative_chars[byte_offsets[1:] - 1]
        return np.array(list(map(len, token_ids))), starts, ends


class IdEncoder:
    """Encode texts as token ids using the ``tokenizers`` library.

    If the tokenizer drops whitespace and never merges a letter with a full stop or comma,
    ``word_by_word`` produces the same ids several times faster: only uncached words are encoded,
    and the first 800,000 distinct words are cached.
    """

    def __init__(self, tokenizer_json: str, word_by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))
        self._word_end_ids = _word_end_ids(self._tokenizer)
        self.encode = self._word_by_word if word_by_word else self._whole
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        sample_texts = pa.array(
            [" One word,  then\nanother one, e.g. this. ", *added_tokens]
        )
        if self.encode(sample_texts) != self._whole(sample_texts):
            raise ValueError("this tokenizer does not encode word by word")

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        token_ids = [
            self._tokenizer.encode(t, add_special_tokens=False).ids
            for t in texts.to_pylist()
        ]
        return pa.array(token_ids, self._word_ids.type)

    def _word_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = _pre_tokenize(texts)
        num_cached = len(self._words)
        # Cached words come first, so new words end up at the tail of the dictionary.
        dict_encoded = pa.concat_arrays(
            [self._words, words.flatten()]
        ).dictionary_encode()
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_new(dict_encoded.dictionary[num_cached:])]
        )
        self._words = dict_encoded.dictionary[:_REMEMBERED_WORDS]
        self._word_ids = word_ids[:_REMEMBERED_WORDS]
        ids_per_word = word_ids.take(dict_encoded.indices[num_cached:])
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        words = words.to_numpy(zero_copy_only=False)
        alpha_ids = map(self._encode_plain, batched(words[is_alpha], _WORDS_PER_CALL))
        non_alpha_ids = map(
            self._encode_words, batched(words[~is_alpha], _WORDS_PER_CALL)
        )
        inverse_order = np.argsort(np.argsort(~is_alpha, stable=True))
        return pa.concat_arrays([self._word_ids[:0], *alpha_ids, *non_alpha_ids]).take(
            inverse_order
        )

    def _encode_plain(self, words: tuple[str, ...]) -> pa.ListArray:
        """Encode alphabetic words, as one text (twice as fast) if tokens mark the word ends."""
        if len(self._word_end_ids):
            [encoded] = self._tokenizer.encode_batch_fast(
                [" ".join(words)], add_special_tokens=False
            )
            token_ids = np.array(encoded.ids, np.uint32)
            word_ends = np.flatnonzero(np.isin(token_ids, self._word_end_ids)) + 1
            if len(word_ends) == len(words):
                return to_list_array(np.diff(word_ends, prepend=0), token_ids)
        return self._encode_words(words)

    def _encode_words(self, words: tuple[str, ...]) -> pa.ListArray:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(token_counts, np.array(encoded.ids, np.uint32))


def _word_end_ids(tokenizer: Tokenizer) -> np.ndarray:
    """Return end-of-word token ids; empty if they are unmarked or an UNK token could end a word."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = (
        tokenizer.get_vocab() if suffix and not tokenizer.model.unk_token else {}
    )
    return np.array(
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)],
        np.uint32,
    )


def _pre_tokenize(texts: pa.Array) -> pa.ListArray:
    """Split on whitespace, and between an ASCII letter and a following full stop or comma."""
    data, offsets = flatten_bytes(texts)
    punct_positions = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    punct_positions = punct_positions[
        np.isin(data[punct_positions - 1], list(string.ascii_letters.encode()))
    ]
    spaced = to_binary_array(
        np.insert(data, punct_positions, ord(" ")),
        offsets + punct_positions.searchsorted(offsets),
    )
    return pc.ascii_split_whitespace(spaced.view(pa.string()))


get_offset_encoder = lru_cache(maxsize=1)(OffsetEncoder)
get_id_encoder = lru_cache(maxsize=1)(IdEncoder)
