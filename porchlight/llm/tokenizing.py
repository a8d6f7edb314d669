"""Encode text as token ids using a ``tokenizers`` file."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from porchlight.llm.arrays import Ragged, lengths_to_offsets, unnest
from porchlight.llm.words import WordCache, Words

_WORDS_PER_CALL = 512
_PROBE_TEXT = " It's  a probe,\t12 words\n\nlong .\r\nor\vso\f "


class TextEncoder:
    """Encodes a batch of texts to the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer splits on whitespace and discards it, only words missing from the cache are encoded.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        full_text_ids, *per_word_ids = self._encode([_PROBE_TEXT, *_PROBE_TEXT.split()])
        self._word_by_word = full_text_ids == list(chain(*per_word_ids))
        if self._word_by_word:
            # Words never contain a newline, so it is a safe delimiter between their token ids.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])

    def encode(self, texts: pa.Array, cache: WordCache) -> Ragged:
        """Return the flattened token ids and per-text offsets. A null text produces no tokens."""
        if not self._word_by_word:
            return unnest(
                pa.array(
                    self._encode(texts.fill_null("").to_pylist()), pa.list_(pa.uint32())
                )
            )
        words = Words.of_lists(pc.ascii_split_whitespace(texts))
        return words.substitute(*cache.look_up(words.distinct, self._encode_words))

    def _encode_words(self, words: pa.Array) -> Ragged:
        strings = words.to_numpy(zero_copy_only=False)
        chunks = [
            "\n".join(strings[i : i + _WORDS_PER_CALL]) + "\n"
            for i in range(0, len(words), _WORDS_PER_CALL)
        ]
        ids = np.fromiter(
            chain.from_iterable(self._encode([chunk])[0] for chunk in chunks), np.uint32
        )
        is_word_token = ids != self._tokenizer.token_to_id("\n")
        return ids[is_word_token], np.append(
            0, lengths_to_offsets(is_word_token)[:-1][~is_word_token]
        )

    def _encode(self, texts: list[str]) -> list[list[int]]:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
