"""Pretrained tokenizers for Spark tasks, loaded from a sentencepiece ``.model`` or a tokenizers ``.json`` file."""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from tillstream.llm.arrays import split_words

FOLDER_VARIABLE = "TOKENIZER_DIR"

# Size limit of the per-task word cache. The cache is cleared once it reaches this many entries.
MEMO_WORDS = 600_000

# Pipeline config of a tokenizer that lowercases, drops whitespace and encodes each run of letters independently.
_WORDWISE_STEPS = {
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {
                "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            },
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
}
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PLAIN_LETTERS = f"^[{_LETTERS}]+$"
_MARKS = '!"#$%&()*+,-./:;?'

# Byte-level vocabularies map bytes that are not visible Latin-1 characters to code points starting at 256.
_INVISIBLE_BYTES = {
    byte: 256 + n for n, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}
_BYTE_SPELLINGS = [_INVISIBLE_BYTES.get(byte, byte) for byte in range(256)]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ[FOLDER_VARIABLE], name)


class BroadcastTokenizer:
    """A tokenizer file that is read once and broadcast. Its size depends on the vocabulary, not the corpus."""

    def __init__(self, spark: SparkSession, path: str):
        classes_by_suffix = {".model": SentencePieceTokenizer, ".json": JsonTokenizer}
        if Path(path).suffix not in classes_by_suffix:
            raise ValueError(f"{path} is neither a .model nor a .json tokenizer.")
        self._kind = classes_by_suffix[Path(path).suffix]
        self._contents = spark.sparkContext.broadcast(Path(path).read_bytes())

    def load(self) -> SentencePieceTokenizer | JsonTokenizer:
        """Deserialize the broadcast tokenizer. Call this once per task."""
        return self._kind(self._contents.value)


class SentencePieceTokenizer:
    """A sentencepiece BPE model, without BOS or EOS tokens."""

    def __init__(self, model_bytes: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        return [
            np.array(ids, np.uint32)
            for ids in self._model.encode(texts.to_pylist(), num_threads=1)
        ]

    def locate(self, text: str) -> tuple[list[int], list[tuple[int, int]], list[bool]]:
        """Return the token ids, their spans in code points, and whether each token is a safe splice point.

        A BPE token sequence is the encoding of its text if and only if every adjacent pair is the encoding of that
        pair's text. Splicing at a shared token creates no new pairs, so any token with a non-empty span is safe.
        """
        encoding = self._model.encode_as_offset_mapping(text)
        return (
            encoding["ids"],
            encoding["offsets"],
            [start < end for start, end in encoding["offsets"]],
        )


class JsonTokenizer:
    """A Hugging Face tokenizers model, without added special tokens, truncation or padding."""

    def __init__(self, model_bytes: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(model_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = (
            _WordTokenCache(self._tokenizer)
            if _supports_per_word_encoding(json.loads(model_bytes))
            else None
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. If words tokenize independently, each distinct word is encoded once."""
        if self._memo is None:
            encodings = (
                self._tokenizer.encode(text, add_special_tokens=False)
                for text in texts.to_pylist()
            )
            return [np.array(encoding.ids, np.uint32) for encoding in encodings]
        words, word_counts = split_words(texts)
        ids_by_word = self._memo.encode(words.dictionary)
        ids_by_text = pa.LargeListArray.from_arrays(
            np.append(0, np.cumsum(word_counts)), ids_by_word.take(words.indices)
        )
        packed_ids = pc.binary_join(ids_by_text, pa.scalar(b"", pa.large_binary()))
        return [np.frombuffer(ids, np.uint32) for ids in packed_ids.to_pylist()]

    def locate(self, text: str) -> tuple[list[int], list[tuple[int, int]], list[bool]]:
        """Return the token ids, their spans in code points, and whether each token is a safe splice point.

        The text is pre-tokenized into words from left to right, and no token crosses a word boundary. Two encodings
        that start a word at the same offset therefore match from that point on.
        """
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        word_ids = encoding.word_ids
        spans = encoding.offsets
        return (
            encoding.ids,
            spans,
            [
                word_id != prev_id
                for prev_id, word_id in zip([None, *word_ids], word_ids)
            ],
        )


class _WordTokenCache:
    """A cache of token ids per word, packed as bytes. Lookups are vectorized, so Python only handles cache misses.

    A plain Latin word is split into its lowercased letters and trailing punctuation, so its variants share one entry.
    The letters bypass the expensive pre-tokenization step and go directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._forget()

    def encode(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.large_string())
        letters = pc.ascii_rtrim(words, _MARKS)
        is_plain = pc.match_substring_regex(letters, _PLAIN_LETTERS)
        punctuation = pc.utf8_ltrim(words, _LETTERS)
        normalized = pc.if_else(is_plain, pc.utf8_lower(letters), words)
        parts = pa.concat_arrays(
            [normalized, pc.if_else(is_plain, punctuation, pa.scalar("", words.type))]
        ).dictionary_encode()
        ids = self._look_up(parts.dictionary).take(parts.indices)
        return pc.binary_join_element_wise(
            ids[: len(words)], ids[len(words) :], pa.scalar(b"", ids.type)
        )

    def _look_up(self, parts: pa.Array) -> pa.Array:
        if len(self._parts) >= MEMO_WORDS:
            self._forget()
        # This argument order builds the hash table from the requested parts rather than the much larger cache.
        request_indices = pc.index_in(self._parts, parts).fill_null(-1).to_numpy()
        cache_indices = np.full(len(parts), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        misses = parts.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._parts) + np.arange(len(misses))
        self._parts = pa.concat_arrays([self._parts, misses])
        self._ids = pa.concat_arrays([self._ids, self._encode_new(misses)])
        return self._ids.take(cache_indices)

    def _encode_new(self, parts: pa.Array) -> pa.Array:
        ids, offsets = [], [0]
        for part, is_plain in zip(
            parts.to_pylist(),
            pc.match_substring_regex(parts, _PLAIN_LETTERS).to_pylist(),
        ):
            if is_plain:
                byte_level_text = (
                    part
                    if part.isascii()
                    else part.encode().decode("latin-1").translate(_BYTE_SPELLINGS)
                )
                ids += [token.id for token in self._merge(byte_level_text)]
            else:
                ids += self._tokenizer.encode(part, add_special_tokens=False).ids
            offsets.append(len(ids))
        buffers = [
            None,
            pa.py_buffer(4 * np.array(offsets, np.int64)),
            pa.py_buffer(np.array(ids, np.uint32)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(parts), buffers)

    def _forget(self) -> None:
        self._parts, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_binary()
        )


def _supports_per_word_encoding(config: dict) -> bool:
    steps = {**(config.get("normalizer") or {}), **(config.get("pre_tokenizer") or {})}
    steps_match = all(
        steps.get(name) == expected for name, expected in _WORDWISE_STEPS.items()
    )
    return steps_match and all(
        re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
    )
