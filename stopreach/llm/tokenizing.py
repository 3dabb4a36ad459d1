"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stopreach.llm.words import lengths_to_offsets

# Each Python worker caches words and their token ids up to this size, enough for over a million words.
CACHE_BYTES = 32 << 20

# Uncached words are joined into texts of this many words, delimited by a rare character whose id marks each word's end.
_WORDS_PER_TEXT = 200
_TEXT_SEPARATOR = b" \x01 "


class TextEncoder:
    """A tokenizer that is serialized with its full definition, so executors do not need the tokenizer file.

    Set ``by_word`` only if the tokenizer discards whitespace and never uses context across it. Each distinct word is
    then encoded only once, which produces the same ids several times faster.
    """

    def __init__(self, tokenizer_file: str | Path, end_id: int, by_word: bool = False):
        self.definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self.end_id, self.by_word = end_id, by_word
        max_id = max(end_id, *Tokenizer.from_str(self.definition).get_vocab().values())
        self.id_bytes = 2 if max_id < 2**16 else 4
        self._known = pa.record_batch(
            dict.fromkeys(("word", "ids"), pa.array([], pa.binary()))
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Encode each text as unsigned ids of ``id_bytes`` bytes, followed by ``end_id``. Treat null as empty."""
        texts, end_token = texts.cast(pa.string()).fill_null(""), self.end_id.to_bytes(
            self.id_bytes, "little"
        )
        if self.by_word:
            return [ids + end_token for ids in self._encode_by_word(texts)]
        return [self._ids_of(text).tobytes() + end_token for text in _as_bytes(texts)]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so extra threads would only busy-wait.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids_of(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, f"<u{self.id_bytes}")

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().cast(pa.binary()).dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return _as_bytes(
            pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words. The cache never evicts, since common words are seen early."""
        hits = self._known.filter(pc.is_in(self._known["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        groups = (
            misses[start : start + _WORDS_PER_TEXT]
            for start in range(0, len(misses), _WORDS_PER_TEXT)
        )
        new_batches = [
            pa.record_batch(
                {"word": group, "ids": self._encode_together(_as_bytes(group))}
            )
            for group in groups
        ]
        if self._known.nbytes < CACHE_BYTES:
            self._known = pa.concat_batches([self._known, *new_batches])
        lookup = pa.concat_batches([hits, *new_batches])
        return lookup["ids"].take(pc.index_in(words, lookup["word"]))

    def _encode_together(self, words: list[bytes]) -> pa.Array:
        """Encode words in one call for speed, falling back to one call per word if the separator is ambiguous."""
        ids = self._ids_of(_TEXT_SEPARATOR.join([*words, b""]))
        separator_ids = self._ids_of(_TEXT_SEPARATOR)
        if len(separator_ids) != 1 or len(
            word_ends := np.flatnonzero(ids == separator_ids)
        ) != len(words):
            return pa.array(
                [self._ids_of(word).tobytes() for word in words], pa.binary()
            )
        offsets = lengths_to_offsets(
            self.id_bytes * (np.diff(word_ends, prepend=-1) - 1)
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids[ids != separator_ids])]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)


def _as_bytes(values: pa.Array) -> list[bytes]:
    return values.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
