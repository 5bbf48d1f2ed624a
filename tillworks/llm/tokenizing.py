"""Encode text as token IDs using the vocabulary file of a public tokenizer."""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
import string
import struct
from collections.abc import Callable
from dataclasses import dataclass
from importlib.metadata import version
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tillworks.llm.batches import from_byte_buffers, sizes_to_offsets, to_byte_buffers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ID_TYPE = np.dtype("<u4")

# Maps each text to a binary value containing its token IDs packed as ID_TYPE.
Encoder = Callable[[pa.Array], pa.Array]

_REMEMBERED_WORDS = 600_000
_WORDS_PER_CALL = 48
# This byte never occurs in UTF-8, so it can safely separate words batched into one call.
_SEPARATOR_BYTE = 0xFF
# The second-to-last byte of each multi-byte UTF-8 whitespace character.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]
# A byte-level pre-tokenizer passes words of Latin letters to the model without splitting them.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Byte-level models map non-printable Latin-1 bytes to code points starting at 256.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file's content, serialised with the tasks so executors need no local copy."""

    library: str
    content: bytes

    @classmethod
    def load(cls, filename: str, folder: str | None = None) -> Vocabulary:
        """Read a ``.json`` or ``.model`` file. The folder defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), filename)
        libraries = {".json": "tokenizers", ".model": "sentencepiece"}
        if path.suffix not in libraries:
            raise ValueError(
                f"Expected a .json or .model tokenizer file, not {path.name}"
            )
        return cls(libraries[path.suffix], path.read_bytes())

    @property
    def version(self) -> str:
        """A digest of the file content and the tokenizer library's name and version."""
        release = f"{self.library} {version(self.library)}\n".encode()
        return hashlib.sha256(release + self.content).hexdigest()

    def encoder(self) -> Encoder:
        """Build an encoder for full texts, without added special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return _make_text_encoder(model.encode)

        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        encode = _make_text_encoder(
            lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        )
        config = json.loads(self.content)
        if not _words_are_independent(config):
            return encode
        if _is_separator_safe(config["model"]):
            encode = _make_batched_word_encoder(tokenizer.model, encode)
        return _make_cached_word_encoder(encode, _delimiter_bytes(config))


def _make_text_encoder(encode: Callable[[str], list[int]]) -> Encoder:
    def encode_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_pack_ids(encode(text)) for text in texts.to_pylist()], pa.large_binary()
        )

    return encode_texts


def _make_cached_word_encoder(encode: Encoder, delimiters: bytes) -> Encoder:
    """Build an encoder equivalent to :func:`_make_text_encoder` that caches token IDs per word."""
    cached_words, cached_ids = pa.array([], pa.large_string()), pa.array(
        [], pa.large_binary()
    )

    def encode_texts(texts: pa.Array) -> pa.Array:
        nonlocal cached_words, cached_ids
        words, first_word_indices = _split_into_words(texts, delimiters)
        dict_encoded = words.dictionary_encode()
        if len(cached_words) > _REMEMBERED_WORDS:
            cached_words, cached_ids = cached_words[:0], cached_ids[:0]
        cache_indices, new_words = _lookup_or_append_words(
            cached_words, dict_encoded.dictionary
        )
        cached_ids = pa.concat_arrays([cached_ids, encode(new_words)])
        cached_words = pa.concat_arrays([cached_words, new_words])
        ids, offsets = to_byte_buffers(
            cached_ids.take(cache_indices).take(dict_encoded.indices)
        )
        return from_byte_buffers(ids, offsets[first_word_indices])

    return encode_texts


def _lookup_or_append_words(
    cached_words: pa.Array, distinct_words: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return each word's cache index, and the uncached words that the caller must append."""
    # index_in builds a hash table from its second argument only, so pass the smaller array there.
    matches = pc.index_in(cached_words, distinct_words)
    cache_indices = np.full(len(distinct_words), -1)
    cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
        matches.is_valid()
    ).to_numpy()
    misses = np.flatnonzero(cache_indices < 0)
    cache_indices[misses] = len(cached_words) + np.arange(len(misses))
    return cache_indices, distinct_words.take(misses)


def _make_batched_word_encoder(
    model: tokenizers.models.Model, encode: Encoder
) -> Encoder:
    """Build an encoder equivalent to ``encode`` that batches plain words directly to the model."""

    def encode_words(words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_indices = np.flatnonzero(is_plain)
        other_indices = np.flatnonzero(~is_plain)
        ids = pa.concat_arrays(
            [
                _encode_with_model(model, words.take(plain_indices)),
                encode(words.take(other_indices)),
            ]
        )
        return ids.take(
            np.argsort(np.concatenate([plain_indices, other_indices]), kind="stable")
        )

    return encode_words


def _encode_with_model(model: tokenizers.models.Model, words: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffers(words)
    separated = np.insert(data, offsets[1:], _SEPARATOR_BYTE)
    mapped_text, _ = codecs.charmap_decode(separated, "strict", _BYTE_TO_UNICODE)
    starts = (offsets[:-1] + np.arange(len(words)))[::_WORDS_PER_CALL]
    chunks = (
        mapped_text[start:end] for start, end in pairwise([*starts, len(mapped_text)])
    )
    ids = np.array(
        [token.id for chunk in chunks for token in model.tokenize(chunk)], ID_TYPE
    )
    is_separator = ids == model.token_to_id(_BYTE_TO_UNICODE[_SEPARATOR_BYTE])
    counts = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
    return from_byte_buffers(
        ids[~is_separator], sizes_to_offsets(counts) * ID_TYPE.itemsize
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _words_are_independent(config: dict) -> bool:
    """Return whether this is a plain byte-level BPE whose tokens never cross word boundaries."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<[^\s.,]+>", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config.get("added_tokens", [])
        )
    )


def _is_separator_safe(model_config: dict) -> bool:
    """Return whether words joined by the separator tokenize the same as they do individually."""
    separator = _BYTE_TO_UNICODE[_SEPARATOR_BYTE]
    whole_word_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model_config.get("type") == "BPE"
        and not any(map(model_config.get, whole_word_options))
        and [token for token in model_config["vocab"] if separator in token]
        == [separator]
    )


def _delimiter_bytes(config: dict) -> bytes:
    """Return the punctuation that is safe to split on because no added token contains it."""
    added_token_chars = "".join(
        token["content"] for token in config.get("added_tokens", [])
    )
    return bytes(
        ord(char) for char in string.punctuation if char not in added_token_chars
    )


def _split_into_words(
    texts: pa.Array, delimiters: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe token boundaries, returning the words and each text's first word index.

    A new word starts where whitespace begins and at any of the ``delimiters`` that follows a
    letter. A newline before a letter becomes a separate word.
    """
    data, offsets = to_byte_buffers(texts)
    previous, current = data[1:-1], data[2:]
    is_letter = _byte_mask(data, string.ascii_letters.encode())
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & _byte_mask(data[1:], delimiters)
    newlines = np.flatnonzero((data[:-1] == ord("\n")) & is_letter[1:])
    newlines = newlines[~np.isin(newlines + 1, offsets)]
    is_boundary[newlines] = is_boundary[newlines + 1] = True
    spaces = (
        np.flatnonzero(
            (previous > ord(" ")) & ((current == ord(" ")) | (current == ord("\n")))
        )
        + 2
    )
    follows_unicode_space = (data[spaces - 1] >= 0x80) & np.isin(
        data[spaces - 2], _UNICODE_SPACE_BYTES
    )
    is_boundary[spaces[~follows_unicode_space]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffers(data, boundaries).view(pa.large_string()), np.searchsorted(
        boundaries, offsets
    )


def _byte_mask(data: np.ndarray, target_bytes: bytes) -> np.ndarray:
    lookup_table = bytes(byte in target_bytes for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)
