"""Byte-pair encoding (BPE) by traversing a trie of distinct words.

Any prefix of an encoding is itself the encoding of the text it covers, so the *last* token of each
prefix of a word is enough to recover all its tokens. That last token is the only token that ends
the prefix and is compatible with the last token of the preceding text (van Antwerpen and Neubeck,
2024). It does not depend on later characters, so it is computed once per trie node and shared by
all words with that prefix.

Token ids are serialised as ``binary``: little-endian unsigned 32-bit integers, the layout that
training data loaders memory-map.
"""

from __future__ import annotations

import json
import re
from collections.abc import Hashable, Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from rollcall.llm.texts import (
    BroadcastModel,
    Value,
    Words,
    apply_in_batches,
    apply_to_text,
    to_list,
)

ID_BYTES = 4

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Latin letters and symbols, which every Unicode version normalises and classifies the same way.
_PLAIN_TEXT_PATTERN = "^[!-~\xa1-\u024f]*$"

# Byte-level vocabularies map these bytes to Latin-1 characters, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NON_PRINTABLE_BYTES = tuple(
    byte for byte in range(256) if byte not in _PRINTABLE_BYTES
)
_SYMBOL_TO_BYTE = dict(enumerate(_NON_PRINTABLE_BYTES, start=256))

# Words are strings of symbols, one character per byte. This offset is added to the last symbol.
_WORD_END_OFFSET = 256
_NO_MERGE_RANK = 1 << 32
# Maximum entries in each per-process cache: words, trie transitions and token pair compatibility.
_MAX_CACHE_SIZE = 400_000


class Vocabulary:
    """A lowercase, byte-level BPE with end-of-word suffixes, read from a ``tokenizers`` JSON file.

    Other tokenizer types raise ``ValueError``. Truncation and padding settings are not applied.
    """

    def __init__(self, path: str):
        self.definition = json.loads(Path(path).read_text(encoding="utf-8"))
        self.model = self.definition.pop("model")
        self.suffix = self.model.get("end_of_word_suffix")
        normalizers = (self.definition["normalizer"] or {}).get("normalizers")
        steps = (self.definition["pre_tokenizer"] or {}).get("pretokenizers", [])
        splits_words = [step["type"] for step in steps] == ["Split", "ByteLevel"]
        if not (self.suffix and splits_words and normalizers == _NORMALIZERS):
            raise ValueError(f"{path} is no lower-case, byte-level BPE with word ends.")
        self.word_pattern = steps[0]["pattern"]["Regex"]
        self.specials = {
            token["content"]: token["id"] for token in self.definition["added_tokens"]
        }

    def symbols(self, token: str) -> str:
        word = token.removesuffix(self.suffix).translate(_SYMBOL_TO_BYTE)
        return _mark_word_end(word) if token.endswith(self.suffix) else word

    def spellings(self) -> pa.Array:
        """Return the token strings, indexed by token id."""
        tokens = {
            id_: token for token, id_ in (self.model["vocab"] | self.specials).items()
        }
        return pa.array(
            [tokens.get(id_) for id_ in range(max(tokens) + 1)], pa.string()
        )


class TrieEncoder:
    """Encodes words given as symbol strings. Tokens are identified internally by merge rank."""

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.model["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m
            for m in vocabulary.model["merges"]
        ]
        tokens = [token for token in ids if len(vocabulary.symbols(token)) == 1]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self._halves: list[tuple[int, int] | None] = [None] * len(tokens)
        self._merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            pair = ranks.get(left), ranks.get(right)
            # Skip merges that earlier merges always pre-empt, as their tokens are unreachable.
            if None not in pair and self._can_follow(*pair):
                ranks[left + right] = self._merged[pair] = len(tokens)
                tokens.append(left + right)
                self._halves.append(pair)
        # Index every token prefix. Complete tokens map to their length, rank and packed id.
        entries = {
            word: (len(word), ranks[token], ids[token].to_bytes(ID_BYTES, "little"))
            for token, word in zip(tokens, map(vocabulary.symbols, tokens))
        }
        self._starts = {
            word[:n]: None for word in entries for n in range(1, len(word))
        } | entries
        self._steps: dict[str, tuple] = {}
        self._verdicts: dict[int, bool] = {}

    def encode(self, words: Iterable[str]) -> dict[str, bytes]:
        """Return the packed token ids of each word.

        Visiting words in sorted order is a depth-first traversal of their trie, so only the current
        path is stored. Each node on it holds the last token of its prefix, and the longest suffix
        of that prefix that starts a token.
        """
        transitions = self._steps
        pair_cache = self._verdicts
        n_tokens = len(self._halves)
        encoded = {}
        prev_word = ""
        path = [(-1, 0, b"", "")]
        for word in sorted(words):
            depth = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                depth += 1
            del path[depth + 1 :]
            suffix = path[depth][3]
            for symbol in word[depth:]:
                suffix, candidates = transitions.get(suffix + symbol) or self._step(
                    suffix + symbol
                )
                for length, rank, packed_id in candidates:
                    prev_rank = path[-length][0]
                    # If no longer token is compatible, the single-symbol token must be.
                    if prev_rank < 0 or length == 1:
                        break
                    if (
                        compatible := pair_cache.get(key := prev_rank * n_tokens + rank)
                    ) is None:
                        compatible = _cache_put(
                            pair_cache, key, self._can_follow(prev_rank, rank)
                        )
                    if compatible:
                        break
                path.append((rank, length, packed_id, suffix))
            reversed_ids, depth = [], len(word)
            while depth:
                _, length, packed_id, _ = path[depth]
                reversed_ids.append(packed_id)
                depth -= length
            encoded[word], prev_word = b"".join(reversed_ids[::-1]), word
        return encoded

    def _step(self, symbols: str) -> tuple[str, tuple[tuple[int, int, bytes], ...]]:
        """Return the longest suffix that starts a token, and all tokens that end ``symbols``."""
        suffixes = [
            symbols[i:] for i in range(len(symbols)) if symbols[i:] in self._starts
        ]
        tokens = tuple(filter(None, map(self._starts.get, suffixes)))
        return _cache_put(self._steps, symbols, (suffixes[0], tokens))

    def _can_follow(self, left: int, right: int) -> bool:
        """Check whether the concatenated text of two tokens encodes to exactly those tokens.

        This undoes their merges in reverse order, looking for a merge across the token boundary
        that would have been applied first.
        """
        merge_ranks = self._merged
        merge_pairs = self._halves
        rank_limit = _NO_MERGE_RANK
        while merge_ranks.get((left, right), _NO_MERGE_RANK) >= rank_limit:
            if left > right and merge_pairs[left]:
                rank_limit, left = left, merge_pairs[left][1]
            elif merge_pairs[right]:
                # When ranks tie, the leftmost merge is applied first.
                rank_limit = right + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False


class TextEncoder:
    """Encodes batches of texts. Only uncached words are passed to the trie encoder."""

    def __init__(self, vocabulary: Vocabulary):
        self._trie = TrieEncoder(vocabulary)
        self._definition = vocabulary.definition
        self._word_or_space = regex.compile(f" |{vocabulary.word_pattern}")
        special_tokens = sorted(vocabulary.specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or ' '})"
        )
        ids = [
            vocabulary.specials[token].to_bytes(ID_BYTES, "little")
            for token in special_tokens
        ]
        # The word cache uses Arrow arrays, which take a fraction of the memory of a dict.
        self._known_words = pa.array([" ", *special_tokens])
        self._known_ids = pa.array([b"", *ids])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text.

        Neither tokens nor normalisation steps span ASCII whitespace, so only the distinct
        whitespace-delimited chunks are split into words. Plain-text chunks are split in a single
        pass, with a space terminating each one.
        """
        chunks = Words.of(texts)
        is_plain = pc.and_not(
            pc.match_substring_regex(chunks.distinct, _PLAIN_TEXT_PATTERN),
            pc.match_substring_regex(chunks.distinct, self._special.pattern),
        )
        plain_text = " ".join([*to_list(chunks.distinct.filter(is_plain)), ""])
        words = self._word_or_space.findall(plain_text.lower())
        for chunk in to_list(chunks.distinct.filter(pc.invert(is_plain))):
            words += [*self._split(chunk), " "]

        dict_array = pa.array(words, pa.string()).dictionary_encode()
        ids_by_word = self._encode_words(dict_array.dictionary)
        ends = np.flatnonzero(
            dict_array.indices.to_numpy()
            == pc.index(dict_array.dictionary, " ").as_py()
        )
        ids_by_chunk = _concatenate(
            ids_by_word.take(dict_array.indices), np.append(0, ends + 1), b""
        )
        chunk_indices = np.argsort(pc.sort_indices(pc.invert(is_plain)).to_numpy())
        return _concatenate(
            ids_by_chunk.take(chunk_indices[chunks.codes]), chunks.bounds, b""
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        # This argument order builds the hash table on the small batch instead of the large cache.
        batch_indices = pc.index_in(self._known_words, words)
        cache_indices = pc.inverse_permutation(batch_indices, max_index=len(words))[
            : len(words)
        ]
        new_words = words.filter(cache_indices.is_null())
        symbols = [
            _mark_word_end(word.decode("latin-1"))
            for word in to_list(new_words.cast(pa.binary()))
        ]
        new_ids = pa.array(map(self._trie.encode(symbols).get, symbols), pa.binary())
        ids = pa.concat_arrays([self._known_ids, new_ids])
        new_indices = np.arange(len(self._known_ids), len(ids), dtype=np.int32)
        self._known_words = pa.concat_arrays([self._known_words, new_words])[
            :_MAX_CACHE_SIZE
        ]
        self._known_ids = ids[:_MAX_CACHE_SIZE]
        return ids.take(
            pc.replace_with_mask(cache_indices, cache_indices.is_null(), new_indices)
        )

    def _split(self, chunk: str) -> list[str]:
        """Split a whitespace-free chunk into special tokens and normalised words."""
        parts = enumerate(self._special.split(chunk))
        return [
            word
            for n, part in parts
            for word in ([part] if n % 2 else self._words_of(part))
        ]

    def _words_of(self, text: str) -> list[str]:
        text = self._unicode_rules.normalizer.normalize_str(text)
        return [
            text[a:b]
            for _, (a, b) in self._unicode_rules.pre_tokenizer.pre_tokenize_str(text)
        ]

    @cached_property
    def _unicode_rules(self) -> Tokenizer:
        """The file's normaliser and pre-tokenizer, for their Unicode tables. The model is empty."""
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        return Tokenizer.from_str(
            json.dumps({**self._definition, "model": empty_model})
        )


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and the packed ``ids`` of each full text, with no special tokens added.

    A null, empty or blank text has no ids. Duplicate rows are each encoded, other columns are
    ignored, and no shuffle is needed. Only the vocabulary is broadcast.
    """
    encoder = BroadcastModel(docs.sparkSession, TextEncoder(vocabulary))
    ids = apply_to_text(lambda texts: encoder.value.encode(texts), "binary")
    return docs.select("doc_id", ids.alias("ids"))


def decode_ids(
    encoded_df: DataFrame, vocabulary: Vocabulary, readable: bool = False
) -> DataFrame:
    """Add or replace ``decoded``: the space-separated tokens of ``ids``, including special tokens.

    With ``readable``, tokens are instead joined into words and their bytes decoded as UTF-8, which
    gives the normalised text. Null ids decode to an empty string, and unknown ids raise an error.
    """
    tokens, separator = vocabulary.spellings(), " "
    if readable:
        translated = (token.translate(_SYMBOL_TO_BYTE) for token in to_list(tokens))
        tokens = pa.array(
            [s.replace(vocabulary.suffix, " ").encode("latin-1") for s in translated]
        )
        separator = b""

    def decode_batch(packed_ids: pa.Array) -> pa.Array:
        ids = np.frombuffer(b"".join(to_list(packed_ids)), "<u4")
        end_offsets = np.cumsum(pc.binary_length(packed_ids).to_numpy()) // ID_BYTES
        joined = _concatenate(tokens.take(ids), np.append(0, end_offsets), separator)
        if not readable:
            return joined
        return pa.array(
            [text.decode(errors="replace").rstrip(" ") for text in to_list(joined)]
        )

    return encoded_df.withColumn(
        "decoded", apply_in_batches(decode_batch, col("ids"), "string")
    )


def _cache_put(cache: dict, key: Hashable, value: Value) -> Value:
    if len(cache) < _MAX_CACHE_SIZE:
        cache[key] = value
    return value


def _mark_word_end(symbols: str) -> str:
    return symbols[:-1] + chr(ord(symbols[-1]) + _WORD_END_OFFSET)


def _concatenate(
    parts: pa.Array, offsets: Iterable[int], separator: str | bytes
) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), parts), separator
    )
