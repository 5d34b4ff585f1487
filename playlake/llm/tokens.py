"""Encode texts as token ids using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from playlake.llm.arrays import to_list_array

# The pipeline of a tokenizer that lowercases, drops whitespace and separates letters, digits and punctuation.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_PRE_TOKENIZERS = [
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
]

# Below this code point, no two letters compose into one under NFC.
_END_OF_CYRILLIC = 0x500


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file. They are serialized with each task, so only the driver needs the file."""

    definition: str
    is_word_wise: bool
    """Whether a text's ids are the concatenation of its words' ids, so each distinct word is encoded only once."""

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        """Read a tokenizer JSON file from the driver's local filesystem."""
        definition = Path(path).read_text("utf-8")
        config = json.loads(definition)
        is_word_wise = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_LEVEL_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_LEVEL_PRE_TOKENIZERS
            and all(
                _is_special_token(token["content"]) for token in config["added_tokens"]
            )
        )
        return cls(definition, is_word_wise)

    def load(self) -> Encoder:
        """Build the tokenizer. Called once per task."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return Encoder(
            tokenizer,
            _build_normalization_map(tokenizer) if self.is_word_wise else None,
        )


def _build_normalization_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each plain letter (one preprocessed the same way in any context) to its normalized, pre-tokenized form."""
    normalization_map = {}
    for letter in filter(str.isalpha, map(chr, range(_END_OF_CYRILLIC))):
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(f"a{letter}a")
        )
        if len(pieces) == 1:
            normalization_map[ord(letter)] = pieces[0][0][1:-1]
    return normalization_map


def _is_special_token(token: str) -> bool:
    """Return whether an added token has the form <|name|>, which word splitting always leaves intact."""
    return token.startswith("<|") and token.endswith("|>") and token[2:-2].isalpha()


@dataclass(frozen=True)
class Encoder:
    """A loaded tokenizer."""

    tokenizer: Tokenizer
    spellings: dict[int, str] | None
    """Normalization map for plain letters, or None if the tokenizer cannot encode word by word."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids, without truncating or adding special tokens."""
        if self.spellings is None:
            return _to_id_list_array(map(self._ids, texts.to_pylist()))
        return _encode_by_distinct_words(texts, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        # Tokens always end between a letter and punctuation; splitting there leaves most words with only plain letters.
        spaced = pc.replace_substring_regex(words, r"([A-Za-z])([.,:;!?])", r"\1 \2")
        return _encode_by_distinct_words(spaced, self._encode_parts)

    def _encode_parts(self, parts: pa.Array) -> pa.ListArray:
        """Encode word parts, bypassing the normalizer and pre-tokenizer for those with only plain letters."""
        tokenize = self.tokenizer.model.tokenize
        plain_pattern = f"^[{''.join(map(chr, self.spellings))}]+$"
        is_plain = pc.match_substring_regex(parts, plain_pattern)
        distinct = pc.if_else(
            is_plain, pc.ascii_lower(parts), parts
        ).dictionary_encode()
        plain_mask = pc.match_substring_regex(
            distinct.dictionary, plain_pattern
        ).to_numpy(zero_copy_only=False)
        ids = (
            (
                [token.id for token in tokenize(part.translate(self.spellings))]
                if plain
                else self._ids(part)
            )
            for part, plain in zip(
                distinct.dictionary.to_numpy(zero_copy_only=False), plain_mask.tolist()
            )
        )
        return _to_id_list_array(ids).take(distinct.indices)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def _encode_by_distinct_words(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Apply `encode` to the distinct words across all texts, then reassemble each text's token ids."""
    words = pc.ascii_split_whitespace(texts)
    distinct = words.flatten().dictionary_encode()
    ids = encode(distinct.dictionary).take(distinct.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


def _to_id_list_array(id_lists: Iterable[list[int]]) -> pa.ListArray:
    ids, offsets = array("I"), [0]
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return to_list_array(np.asarray(ids), np.array(offsets))
