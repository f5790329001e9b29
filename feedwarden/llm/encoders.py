"""Tokenizer wrappers that cache token IDs per pre-token.

A pre-token is a word with its leading whitespace. In most vocabularies no token spans a pre-token boundary, so a text's
token IDs are the concatenation of its pre-tokens' IDs and each distinct pre-token only needs to be encoded once. This
property is checked when the vocabulary is loaded. If it does not hold, each text is treated as a single pre-token.
"""

from __future__ import annotations

import json
import os
import re
from abc import ABC, abstractmethod
from array import array
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedwarden.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    hash_strings,
    ranges,
    get_bytes_and_offsets,
)
from feedwarden.llm.hash_table import ABSENT, HashTable

CACHE_ENTRIES = 1 << 20
CACHE_IDS_PER_ENTRY = 5
ENCODE_BATCH_SIZE = 512

# The symbol SentencePiece uses to represent a space.
SPACE_MARKER = "▁"
WHITESPACE_CHARS = (
    "".join(char for char in map(chr, range(0x3001)) if char.isspace()) + SPACE_MARKER
)


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded pre-tokens: `codes` indexes into `distinct`, and `bounds` holds the per-text offsets."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


class TokenIdCache:
    """Cache of token IDs keyed by pre-token hash. Uses about 50 MB of flat arrays and is cleared when full."""

    def __init__(self) -> None:
        self._ids = np.empty(CACHE_ENTRIES * CACHE_IDS_PER_ENTRY, np.uint32)
        self._bounds = np.zeros(CACHE_ENTRIES + 1, np.int32)
        self._table = HashTable(CACHE_ENTRIES, np.int32)
        self._entries = 0

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the cache hit mask, the flattened token IDs of the hits, and the token count per hit."""
        entries = self._table.lookup(hashes)
        is_hit = entries != ABSENT
        starts = self._bounds[entries[is_hit]]
        lengths = self._bounds[entries[is_hit] + 1] - starts
        return is_hit, self._ids[ranges(starts, lengths)], lengths

    def keep(self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        start_entry = self._entries
        end_entry = self._entries + len(hashes)
        offset = int(self._bounds[self._entries])
        if end_entry > CACHE_ENTRIES or offset + len(ids) > len(self._ids):
            self._table.clear()
            self._entries = 0
            return
        self._table.insert(hashes, np.arange(start_entry, end_entry))
        self._ids[offset : offset + len(ids)] = ids
        self._bounds[start_entry : end_entry + 1], self._entries = (
            offset + lengths_to_offsets(lengths),
            end_entry,
        )


class Encoder(ABC):
    """Produces the same token IDs as the underlying tokenizer, without BOS/EOS tokens, truncation or padding."""

    def __init__(self, splittable: bool):
        self._cuttable = splittable

    @cached_property
    def _cache(self) -> TokenIdCache:
        return TokenIdCache()

    @abstractmethod
    def encode(self, pretokens: list[str]) -> list[list[int]]:
        """Encode each pre-token with the underlying tokenizer."""

    def fresh_ids(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 pre-tokens, bypassing the cache. Return flattened token IDs and the count per pre-token."""
        ids, lengths = array("I"), array("q")
        for batch in batched(
            pretokens.to_numpy(zero_copy_only=False), ENCODE_BATCH_SIZE
        ):
            for encoded in self.encode(
                [pretoken.decode(errors="replace") for pretoken in batch]
            ):
                ids.fromlist(encoded)
                lengths.append(len(encoded))
        return np.asarray(ids), np.asarray(lengths)

    def cut(self, texts: pa.Array) -> PreTokens:
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._cuttable:
            is_boundary[_find_word_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = pc.dictionary_encode(to_binary_array(data, boundaries))
        return PreTokens(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )

    def cached_ids(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct pre-tokens using the cache. Return flattened token IDs and per-pre-token offsets."""
        hashes = hash_strings(pretokens)
        lengths = np.empty(len(pretokens), np.int64)
        is_hit, hit_ids, hit_lengths = self._cache.find(hashes)
        new_ids, new_lengths = self.fresh_ids(pretokens.filter(~is_hit))
        self._cache.keep(hashes[~is_hit], new_ids, new_lengths)
        lengths[is_hit], lengths[~is_hit] = hit_lengths, new_lengths
        from_cache = np.repeat(is_hit, lengths)
        ids = np.empty(len(from_cache), np.uint32)
        ids[from_cache], ids[~from_cache] = hit_ids, new_ids
        return ids, lengths_to_offsets(lengths)


class TokenizersEncoder(Encoder):
    """Encoder for a Hugging Face tokenizers `.json` file."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain_byte_level = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }.items() <= pre_tokenizer.items()
        has_spanning_tokens = any(
            token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
        super().__init__(
            is_plain_byte_level
            and config["normalizer"] is None
            and not has_spanning_tokens
        )
        # Byte-level tokens use one character per byte, whereas added tokens are stored as literal text.
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        self._token_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int32)

    def encode(self, pretokens: list[str]) -> list[list[int]]:
        """Encode pre-tokens, concatenating those that can be safely joined to amortize per-call overhead."""
        can_concat = [
            self._cuttable and text[0] in " \n" and text[-1] not in WHITESPACE_CHARS
            for text in pretokens
        ]
        batch = list(compress(pretokens, can_concat))
        ids = self._ids("".join(batch))
        byte_ends = np.cumsum([len(text.encode()) for text in batch])
        token_ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), byte_ends, side="right"
        ).tolist()
        id_slices = (ids[start:end] for start, end in pairwise([0, *token_ends]))
        return [
            next(id_slices) if in_batch else self._ids(text)
            for text, in_batch in zip(pretokens, can_concat)
        ]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


class SentencePieceEncoder(Encoder):
    """Encoder for a SentencePiece `.model` file."""

    def __init__(self, model_proto: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model_proto)
        probe = " ﬁ  A\n"
        only_marks_spaces = processor.normalize(probe) == f" {probe}".replace(
            " ", SPACE_MARKER
        )
        pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        has_spanning_tokens = any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}|\n", piece) for piece in pieces
        )
        super().__init__(
            only_marks_spaces
            and not has_spanning_tokens
            and processor.unk_id() not in processor.encode("\n")
        )
        # SentencePiece adds a dummy prefix space to every input. A leading newline absorbs it and never merges.
        self._lead = "\n" if self._cuttable else ""
        self._lead_ids = len(processor.encode(self._lead))

    def cut(self, texts: pa.Array) -> PreTokens:
        if self._cuttable:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return super().cut(texts)

    def encode(self, pretokens: list[str]) -> list[list[int]]:
        encoded = self._processor.encode(
            [self._lead + pretoken for pretoken in pretokens], num_threads=1
        )
        return [ids[self._lead_ids :] for ids in encoded]


def load_encoder(file: str) -> Encoder:
    """Load an encoder from a vocabulary file, which only needs to exist on this machine.

    Relative paths are resolved against `$TOKENIZER_DIR`, if set.
    """
    path = Path(os.environ.get("TOKENIZER_DIR", ""), file)
    if path.suffix == ".json":
        return TokenizersEncoder(path.read_text(encoding="utf-8"))
    if path.suffix == ".model":
        return SentencePieceEncoder(path.read_bytes())
    raise ValueError(f"{file} is neither a .json nor a .model vocabulary")


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets in UTF-8 text where a space or newline follows a non-whitespace character."""
    offsets = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) + 1
    prev_bytes = data[offsets - 1]
    follows_whitespace = prev_bytes <= ord(" ")
    multibyte = np.flatnonzero(prev_bytes >= 0x80)
    trailing_bytes = sum(
        data[np.maximum(offsets[multibyte] - i - 1, 0)].astype(np.int32) << 8 * i
        for i in range(3)
    )
    whitespace_codes = [int.from_bytes(char.encode()) for char in WHITESPACE_CHARS]
    follows_whitespace[multibyte] = np.isin(trailing_bytes, whitespace_codes) | np.isin(
        trailing_bytes & 0xFFFF, whitespace_codes
    )
    return offsets[~follows_whitespace]
