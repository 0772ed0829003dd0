"""Byte-level BPE encoding and decoding using an inverted index of pair positions.

For each slice of its partition, a task concatenates the distinct words and indexes the positions
of every mergeable adjacent pair. It processes ranks in ascending order, applies each merge at all
its positions at once, and indexes the resulting pairs by rank. Each merge is therefore one
vectorised step regardless of how many documents contain it, and the cost per byte does not grow
with word length.
"""

import heapq
import json
import unicodedata
from collections.abc import Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from lessonlens.llm.tables import with_fields
from lessonlens.llm.texts import (
    lengths_to_offsets,
    from_utf8_bytes,
    map_slices,
    run_starts,
    text_or_empty,
    to_utf8_bytes,
)

# Byte-level pre-tokenization pattern that splits text into words; merges never cross words.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Possible first bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"

_SENTINEL = -1
_SLICE_BYTES = 6 << 20
_SLICE_TOKENS = 2 << 20


class Vocabulary:
    """A byte-level BPE vocabulary: token ids, ranked merges and special tokens (never split)."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int],
    ):
        if any(" " in token for token in special_tokens):
            raise ValueError("A special token cannot hold a space")
        id_to_bytes = {token_id: token for token, token_id in ids.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        self.spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
        )
        self.byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self.special = dict(special_tokens)
        merge_rules = [
            (ids[left], ids[right], ids[left + right]) for left, right in merges
        ]
        self.merges = np.array(merge_rules, np.int32).reshape(-1, 3)
        # Append a sentinel key that matches no pair, so searchsorted results stay in bounds.
        keys = np.append(
            _pair_keys(self.merges[:, 0], self.merges[:, 1]), np.iinfo(np.int64).max
        )
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a ``tokenizers`` JSON file. Only the driver needs the file.

        Raises ``ValueError`` if the tokenizer is not plain byte-level BPE. Truncation and padding
        settings are ignored.
        """
        config = json.loads(Path(path).read_text("utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        byte_decoder = _build_byte_decoder()

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        model = config["model"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ids = {
            to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
            if token not in special_tokens
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            ids,
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            special_tokens,
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or -1 if it has no merge rule."""
        keys = _pair_keys(left, right)
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _SENTINEL)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, without truncation.

    Null text is treated as empty and produces no tokens. Special tokens in the text map to their
    ids, but none are inserted. Requires no shuffle and preserves duplicate rows and other columns.
    An existing ``token_ids`` column is overwritten.
    """
    ids = map_slices(
        lambda texts: encode_texts(texts, vocabulary),
        text_or_empty(),
        "array<int>",
        limit=_SLICE_BYTES,
    )
    return docs.withColumn("token_ids", ids)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded_text`` by decoding ``token_ids``, including special tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8
    is replaced with U+FFFD.
    """
    ids = F.coalesce(F.col("token_ids").cast("array<long>"), F.array())
    texts = map_slices(
        lambda id_lists: decode_ids(id_lists, vocabulary),
        ids,
        "string",
        limit=_SLICE_TOKENS,
        sizes=F.size(ids),
    )
    return encoded_df.withColumn("decoded_text", texts)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the result of ``encode`` followed by ``decode``, using a single Python UDF pass."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts, vocabulary)
        columns = [ids, decode_ids(ids, vocabulary)]
        return pa.StructArray.from_arrays(columns, ["token_ids", "decoded_text"])

    output_schema = "token_ids array<int>, decoded_text string"
    return with_fields(
        docs,
        map_slices(
            encode_and_decode, text_or_empty(), output_schema, limit=_SLICE_BYTES
        ),
    )


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode texts to token ids, processing each distinct phrase and word only once."""
    phrases, phrase_offsets = _phrases(texts, vocabulary)
    phrases = phrases.dictionary_encode()
    words_by_phrase = _pretokenize_phrases(phrases.dictionary, vocabulary)
    words = words_by_phrase.values.dictionary_encode()
    word_token_ids = _PairIndex(words.dictionary, vocabulary).merge_all()
    phrase_token_ids = _concat_lists(
        word_token_ids.take(words.indices), words_by_phrase.offsets
    )
    return _concat_lists(phrase_token_ids.take(phrases.indices), phrase_offsets)


def decode_ids(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids to a string."""
    ids = id_lists.flatten().fill_null(_SENTINEL).to_numpy()
    in_vocabulary = (ids >= 0) & (ids < len(vocabulary.spellings))
    offsets = lengths_to_offsets(in_vocabulary)[
        lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
    ]
    tokens = pa.ListArray.from_arrays(
        offsets, vocabulary.spellings.take(ids[in_vocabulary])
    )
    byte_strings = pc.binary_join(tokens, b"").to_pylist()
    return pa.array(
        [data.decode("utf-8", "replace") for data in byte_strings], pa.string()
    )


class _PairIndex:
    """Words stored as doubly linked lists of token ids, with pair positions indexed by merge rank.

    Uses lazy deletion: a position stays in the index when a neighbour changes and is revalidated
    when its rank is processed. The last node is a sentinel that both ends of every word link to.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, self._bounds = to_utf8_bytes(words)
        self._vocabulary = vocabulary
        self._ids = np.append(vocabulary.byte_ids[data], np.int32(_SENTINEL))
        positions = np.arange(len(self._ids), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._before[self._bounds[:-1]] = self._after[self._bounds[1:] - 1] = positions[
            -1
        ]
        self._after[-1] = positions[-1]
        for token, token_id in vocabulary.special.items():
            if (word_idx := words.index(token).as_py()) >= 0:
                self._ids[self._bounds[word_idx] : self._bounds[word_idx + 1]] = (
                    _SENTINEL
                )
                self._ids[self._bounds[word_idx]] = token_id
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._file(positions[:-1])

    def merge_all(self) -> pa.ListArray:
        """Apply every merge, lowest rank first, and return the token ids of each word."""
        while self._active_ranks:
            self._merge(heapq.heappop(self._active_ranks))
        is_token = self._ids != _SENTINEL
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_token)[self._bounds], self._ids[is_token]
        )

    def _merge(self, rank: int) -> None:
        left, right, merged = self._vocabulary.merges[rank]
        positions = np.concatenate(self._positions.pop(rank))
        positions = positions[
            (self._ids[positions] == left)
            & (self._ids[self._after[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = self._after[positions]
        self._ids[positions], self._ids[right_positions] = merged, _SENTINEL
        self._after[positions] = self._after[right_positions]
        self._before[self._after[positions]] = positions
        affected = np.sort(np.concatenate([self._before[positions], positions]))
        self._file(affected[run_starts(affected)])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of the same id, keeping every other pair from the left."""
        indices = np.arange(len(positions))
        overlaps_previous = np.append(
            False, self._after[positions[:-1]] == positions[1:]
        )
        run_start = np.maximum.accumulate(np.where(overlaps_previous, 0, indices))
        return positions[(indices - run_start) % 2 == 0]

    def _file(self, positions: np.ndarray) -> None:
        ranks = self._vocabulary.ranks(
            self._ids[positions], self._ids[self._after[positions]]
        )
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(run_starts(ranks) & (ranks != _SENTINEL))
        groups = pairwise([*starts.tolist(), len(positions)])
        for rank, (start, stop) in zip(ranks[starts].tolist(), groups):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active_ranks, rank)
            self._positions[rank].append(positions[start:stop])


def _phrases(texts: pa.Array, vocabulary: Vocabulary) -> tuple[pa.Array, np.ndarray]:
    """Split before each space guaranteed to start a word; return phrases and per-text offsets."""
    data, text_offsets = to_utf8_bytes(texts)
    is_word_lead_byte = np.ones(256, bool)
    is_word_lead_byte[
        [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in vocabulary.special)]
    ] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(data[1:])] = (data[:-1] == ord(" ")) & is_word_lead_byte[data[1:]]
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    return from_utf8_bytes(data, split_offsets), split_offsets.searchsorted(
        text_offsets
    )


def _pretokenize_phrases(phrases: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    special_tokens = sorted(vocabulary.special, key=len, reverse=True)
    special_pattern = regex.compile(f"({'|'.join(map(regex.escape, special_tokens))})")

    def pretokenize_with_special_tokens(phrase: str) -> list[str]:
        parts = enumerate(special_pattern.split(phrase))
        return [
            word
            for i, part in parts
            for word in ([part] if i % 2 else _pretokenize(part))
        ]

    special_mask = np.zeros(len(phrases), bool)
    for token in special_tokens:
        special_mask |= pc.match_substring(phrases, token).to_numpy(
            zero_copy_only=False
        )
    words = [
        pretokenize_with_special_tokens(phrase) if has_special else _pretokenize(phrase)
        for phrase, has_special in zip(
            phrases.to_numpy(zero_copy_only=False), special_mask.tolist()
        )
    ]
    return pa.array(words, pa.list_(pa.string()))


def _pretokenize(phrase: str) -> list[str]:
    """Split a phrase that contains no special tokens into words.

    Whether a character newer than Python's Unicode database counts as a letter depends on the regex
    engine version, so the rare phrases that contain one fall back to the ``tokenizers`` engine.
    """
    if (
        phrase.isascii()
        or phrase.isprintable()
        or "Cn" not in map(unicodedata.category, phrase)
    ):
        return _PRETOKENIZE_PATTERN.findall(phrase)
    pretokens = ByteLevel(add_prefix_space=False).pre_tokenize_str(phrase)
    return [phrase[start:end] for _, (start, end) in pretokens]


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray | pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _build_byte_decoder() -> dict[int, int]:
    """Map the placeholder characters in vocabulary files (U+0100 onward) to non-printable bytes."""
    unprintable = (
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    )
    return dict(enumerate(unprintable, start=0x100))


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(map(model.get, model_options))
        and not any(
            any(map(token.get, token_options)) for token in config["added_tokens"]
        )
    )
