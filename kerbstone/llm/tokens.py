"""Batch-encode texts to token ids using a tokenizer file from the ``tokenizers`` library."""

from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from kerbstone.llm.tasks import split_words

ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 480_000

_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
_PROBE_TEXT = "Tokens,  tokens.\n\tÉTÉ ß don't 'll x1 42 a.b $$$. é qzxjv 漢字 "


class Encoder:
    """Encodes texts to the same ids as full-text tokenization, without adding special tokens.

    If a probe text shows that the tokenizer ignores case and whitespace, a text's ids are built by
    concatenating its words' ids. Each distinct word is then tokenized once, which is much faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        self.by_word = self._encode_by_word(pa.array([_PROBE_TEXT])) == [
            self._encode_whole(_PROBE_TEXT)
        ]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids, packed as little-endian unsigned 32-bit integers."""
        if self.by_word:
            return self._encode_by_word(texts)
        return [self._encode_whole(text) for text in texts.to_pylist()]

    def _encode_whole(self, text: str) -> bytes:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE).tobytes()

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        text_indices, vocab_indices, vocab = split_words(texts)
        is_plain = pc.match_substring_regex(vocab, _PLAIN_WORD_PATTERN)
        stripped = pc.utf8_rtrim(vocab, ".,")
        has_punctuation = pc.and_(is_plain, pc.not_equal(stripped, vocab))
        ids_by_word = pc.binary_join_element_wise(
            self._cached(pc.if_else(is_plain, pc.utf8_lower(stripped), vocab)),
            self._cached(
                pc.if_else(has_punctuation, pc.utf8_slice_codeunits(vocab, -1), "")
            ),
            b"",
        )
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        ids_by_text = pa.LargeListArray.from_arrays(
            offsets, ids_by_word.take(vocab_indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _cached(self, words: pa.Array) -> pa.Array:
        if len(self._known) > MAX_CACHED_WORDS:
            # Evict the newest entries, since words seen first tend to be the most frequent.
            self._known = dict(islice(self._known.items(), MAX_CACHED_WORDS * 2 // 3))
        encoded = words.dictionary_encode()
        cache_get = self._known.get
        ids = [
            cache_get(word) or self._learn(word)
            for word in encoded.dictionary.to_numpy(False)
        ]
        return pa.array(ids, pa.binary()).take(encoded.indices)

    def _learn(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            tokens = self._tokenizer.model.tokenize(word)
            ids = np.array([token.id for token in tokens], ID_TYPE).tobytes()
        else:
            ids = self._encode_whole(word)
        if len(word) <= 64:
            self._known[word] = ids
        return ids


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return one encoder per worker process, so its word cache is reused across tasks."""
    return Encoder(definition)
