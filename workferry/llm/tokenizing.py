"""Tokenize texts without truncation, using a tokenizer file from the ``tokenizers`` library."""

import os
import re
import unicodedata
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from workferry.llm.arrays import to_list_array, lengths_to_offsets
from workferry.llm.tasks import chunk_texts

# Memory limit for each worker's cache of token ids by word.
_MAX_CACHE_BYTES = 48 << 20
_BYTES_PER_CALL = 1 << 14
_PROBE_TEXT = " It's 12\tsmall  words,\r\nnot\x0bone\x0c... ́é x "
_NON_SPACE_WHITESPACE = re.compile(r"[^\S ]")
# A byte-level vocabulary maps these bytes to code points from 256 up, and all others to Latin-1.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]


def resolve_tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


class TokenEncoder:
    """Batch text encoder. Its vocabulary is serialized with it, so executors need no file.

    Use ``word_wise`` for tokenizers that drop whitespace and never merge across it. It produces the
    same ids many times faster by encoding each distinct word once.
    """

    def __init__(self, path: str | Path, word_wise: bool = False):
        self.tokenizer = Tokenizer.from_file(str(path))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.word_wise = word_wise
        self.size = max(self.tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self._words = pa.array([], pa.string())
        self._word_ids = to_list_array(np.empty(0, self.id_type), [])
        if word_wise:
            text_ids, word_ids = (
                self._whole(pa.array(texts))
                for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
            )
            if not text_ids.flatten().equals(word_ids.flatten()):
                raise ValueError(
                    f"{path} encodes white space, so it cannot work word by word"
                )
            self._spellings = _spellings(self.tokenizer, self.size)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without special tokens, and each text's offset."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self.word_wise:
            id_lists = self._whole(texts)
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        id_lists = self._recall(words.dictionary).take(words.indices)
        return (
            id_lists.values.to_numpy(),
            id_lists.offsets.to_numpy()[word_lists.offsets.to_numpy()],
        )

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        id_lists = []
        for chunk in chunk_texts(texts, _BYTES_PER_CALL):
            encodings = self.tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            id_lists += [np.array(encoding.ids, self.id_type) for encoding in encodings]
        return to_list_array(np.concatenate(id_lists), [len(ids) for ids in id_lists])

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words in the worker's cache, encoding only misses."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        chunks = (misses[chunk] for chunk in chunk_texts(misses, _BYTES_PER_CALL))
        encoded = (
            self._spell(chunk.to_numpy(zero_copy_only=False).tolist())
            for chunk in chunks
        )
        word_ids = pa.concat_arrays([self._word_ids, *encoded])
        if self._words.nbytes + misses.nbytes + word_ids.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, misses]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _spell(self, words: list[str]) -> pa.ListArray:
        """Encode words in a single call and align the tokens to words by byte length.

        This requires the tokens to decode to exactly the lowercased words. Otherwise, fall back to
        offset tracking, which makes the tokenizer much slower.
        """
        text = " ".join(words)
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoding.ids, self.id_type)
        tokens = self._spellings.take(ids)
        decoded = pc.binary_join(to_list_array(tokens, [len(ids)]), b"")[0].as_py()
        normalized = _NON_SPACE_WHITESPACE.sub(
            "", unicodedata.normalize("NFC", text).lower()
        ).encode()
        if decoded != normalized.replace(b" ", b""):
            return self._spell_by_offsets(words)
        word_starts = lengths_to_offsets([*map(len, normalized.split(b" "))])
        id_offsets = np.searchsorted(
            lengths_to_offsets(pc.binary_length(tokens).to_numpy()), word_starts
        )
        return to_list_array(ids, np.diff(id_offsets))

    def _spell_by_offsets(self, words: list[str]) -> pa.ListArray:
        encoding = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        token_starts = np.fromiter(chain.from_iterable(encoding.offsets), np.int64)[::2]
        id_offsets = np.searchsorted(
            token_starts, lengths_to_offsets([len(word) + 1 for word in words])
        )
        return to_list_array(np.array(encoding.ids, self.id_type), np.diff(id_offsets))


def _spellings(tokenizer: Tokenizer, vocab_size: int) -> pa.BinaryArray:
    """Return the bytes each token id decodes to in a byte-level vocabulary (never empty)."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    tokens = (
        (tokenizer.id_to_token(token_id) or "").removesuffix(suffix)
        for token_id in range(vocab_size)
    )
    byte_decoder = dict(enumerate(_UNPRINTABLE_BYTES, 256))
    return pa.array(
        [
            token.translate(byte_decoder).encode("latin-1", "replace") or b" "
            for token in tokens
        ]
    )
