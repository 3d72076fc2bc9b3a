"""Byte pair encoding (BPE) and decoding with a given vocabulary, matching ``tokenizers``.

A word's symbols are stored in a doubly linked list, and candidate merges in a priority queue
ordered by rank. The queue uses lazy deletion: entries invalidated by a merge are skipped when
popped. Encoding a word of n bytes therefore takes O(n log n) time.

Both encoding and decoding are row-wise transformations and require no shuffle.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trueup.llm.tasks import make_batch_udf, encode_utf8, with_column_no_pushdown
from trueup.llm.texts import counts_to_offsets

# Byte-level alphabet: printable bytes map to themselves, the rest to code points from U+0100 up.
_PRINTABLE_BYTES = [byte for byte in range(ord("!"), 256) if chr(byte).isprintable()]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + i): byte for i, byte in enumerate(_NON_PRINTABLE_BYTES)
}

# The two supported pre-tokenization configs, as they appear in tokenizer files. Uncased lowercases
# and drops whitespace; cased preserves the text and attaches a space to the following word.
_UNCASED_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_UNCASED_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _UNCASED_WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            _BYTE_LEVEL | {"use_regex": False},
        ],
    },
}
_CASED_CONFIG = {"normalizer": None, "pre_tokenizer": _BYTE_LEVEL | {"use_regex": True}}
_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

_UNCASED_WORD_RE = regex.compile(_UNCASED_WORD_PATTERN)
_BEFORE_SPACE = re.compile(rb"(?<=[!-~])(?= )")

# Both (left id, right id) and (rank, merged id) pairs are bit-packed into a single integer.
_ID_BITS = 24
_ID_MASK = 2**_ID_BITS - 1
_NO_SYMBOL = _ID_MASK

# These limits cap each task's encoding cache at about 100 MB.
_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHE_KEY_BYTES = 32


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer data needed for encoding and decoding. A few MB in size, sent to every task.

    Attributes:
        byte_ids, last_byte_ids: Token id of each byte inside a word and at the end of a word.
        merges: Maps a packed pair of ids to the packed merge rank and merged id.
        cutting: Tokenizer JSON with an empty vocabulary, used to normalize and pre-tokenize text.
        strings, separator: Decoded bytes for each id, and the delimiter used to join them.
    """

    byte_ids: list[int]
    last_byte_ids: list[int]
    merges: dict[int, int]
    special_ids: dict[bytes, int]
    cutting: str
    lowers: bool
    strings: list[bytes]
    separator: bytes

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Load a byte-level BPE file in ``tokenizers`` format. Only the driver needs the file."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        preprocessing = {k: config[k] for k in _CASED_CONFIG}
        decoder = config["decoder"] and config["decoder"]["type"]
        if (
            model["type"] != "BPE"
            or preprocessing not in (_UNCASED_CONFIG, _CASED_CONFIG)
            or decoder not in (None, "ByteLevel")
            or any(map(model.get, _UNSUPPORTED_OPTIONS))
            or any(
                token[option]
                for token in added_tokens
                for option in _UNSUPPORTED_TOKEN_OPTIONS
            )
        ):
            raise ValueError(f"{path} is not a kind of tokenizer that is supported")
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        alphabet = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        special_ids = {token["content"].encode(): token["id"] for token in added_tokens}
        id_to_bytes = {
            vocab[token]: _token_to_bytes(token) if decoder else token.encode()
            for token in vocab
        }
        id_to_bytes |= {token_id: token for token, token_id in special_ids.items()}
        return cls(
            byte_ids=[vocab[char] for char in alphabet],
            last_byte_ids=[vocab[char + word_suffix] for char in alphabet],
            merges={
                vocab[left] << _ID_BITS
                | vocab[right]: rank << _ID_BITS
                | vocab[left + right]
                for rank, (left, right) in enumerate(pairs, 1)
            },
            special_ids=special_ids,
            cutting=json.dumps(
                preprocessing | {"model": {"type": "BPE", "vocab": {}, "merges": []}}
            ),
            lowers=preprocessing == _UNCASED_CONFIG,
            strings=[id_to_bytes[token_id] for token_id in range(len(id_to_bytes))],
            separator=b"" if decoder else b" ",
        )


def with_token_ids(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` by encoding the full ``text``. Null or empty text yields an empty array.

    Special tokens are not added, but any that appear in the text are encoded as their ids.
    """
    encode_udf = make_batch_udf(
        docs_df.sparkSession, _Encoder(vocabulary).encode, "array<int>"
    )
    return with_column_no_pushdown(
        docs_df, "token_ids", encode_udf(encode_utf8("text"))
    )


def with_decoded_text(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded`` by concatenating the vocabulary strings for ``token_ids``.

    If the tokenizer has no decoder, raw tokens are joined with spaces. A null array yields an
    empty string, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    token_bytes = pa.array(vocabulary.strings)
    separator = vocabulary.separator

    def decode(batch: pa.Array) -> pa.Array:
        ids = batch.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(token_bytes))
        offsets = counts_to_offsets(in_vocab)[
            counts_to_offsets(batch.value_lengths().fill_null(0).to_numpy())
        ]
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes.take(ids[in_vocab])),
            separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    ids = F.col("token_ids").cast("array<int>")
    return docs_df.withColumn(
        "decoded", make_batch_udf(docs_df.sparkSession, decode, "string")(ids)
    )


def apply_merges(symbols: list[int], merges: dict[int, int]) -> list[int]:
    """Apply all BPE merges to ``symbols``, lowest rank first, breaking ties from left to right."""
    get_merge = merges.get
    symbols = [_NO_SYMBOL, *symbols, _NO_SYMBOL]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols) + 1))
    queue = [
        (merge, pos)
        for pos in range(1, len(symbols) - 2)
        if (merge := get_merge(symbols[pos] << _ID_BITS | symbols[pos + 1]))
    ]
    heapify(queue)
    while queue:
        merge, pos = heappop(queue)
        successor = next_pos[pos]
        if get_merge(symbols[pos] << _ID_BITS | symbols[successor]) != merge:
            continue
        symbols[pos] = symbol = merge & _ID_MASK
        symbols[successor] = _NO_SYMBOL
        left, right = prev_pos[pos], next_pos[successor]
        next_pos[pos], prev_pos[right] = right, pos
        if merge := get_merge(symbols[left] << _ID_BITS | symbol):
            heappush(queue, (merge, left))
        if merge := get_merge(symbol << _ID_BITS | symbols[right]):
            heappush(queue, (merge, pos))
    return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


class _Encoder(dict):
    """BPE encoder that memoizes the packed token ids of each whitespace-delimited run of bytes."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._vocabulary = vocabulary
        self._cutter = Tokenizer.from_str(vocabulary.cutting)
        longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._specials = re.compile(
            b"(%b)" % (b"|".join(map(re.escape, longest_first)) or b"(?!)")
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        packed = [b"".join(self._packed_ids(text)) for text in texts.to_pylist()]
        offsets = counts_to_offsets([len(ids) // 4 for ids in packed])
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), "<i4"))

    def _packed_ids(self, text: bytes) -> Iterator[bytes]:
        for i, part in enumerate(self._specials.split(text)):
            if i % 2:
                yield pack("<i", self._vocabulary.special_ids[part])
            else:
                runs = (
                    part.split()
                    if self._vocabulary.lowers
                    else _BEFORE_SPACE.split(part)
                )
                yield b"".join(map(self.__getitem__, runs))

    def __missing__(self, run: bytes) -> bytes:
        text = run.decode(errors="replace")
        if self._vocabulary.lowers and (text.isascii() or max(text) <= "\xff"):
            words = _UNCASED_WORD_RE.findall(text.lower())
            ids = (
                self._word(run)
                if words == [text]
                else b"".join(self[w.encode()] for w in words)
            )
        else:
            ids = b"".join(map(self._word, self._cut(text)))
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(run) <= _MAX_CACHE_KEY_BYTES:
            self[run] = ids
        return ids

    def _cut(self, text: str) -> list[bytes]:
        """Normalize and pre-tokenize ``text`` with the ``tokenizers`` library.

        Outside Latin-1, case mappings and letter classes vary by Unicode version, so the library
        is the source of truth.
        """
        if self._vocabulary.lowers:
            text = self._cutter.normalizer.normalize_str(text)
        return [
            _token_to_bytes(word)
            for word, _ in self._cutter.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _word(self, word: bytes) -> bytes:
        vocabulary = self._vocabulary
        symbols = [*map(vocabulary.byte_ids.__getitem__, word)]
        symbols[-1] = vocabulary.last_byte_ids[word[-1]]
        ids = apply_merges(symbols, vocabulary.merges)
        return pack(f"<{len(ids)}i", *ids)


def _token_to_bytes(token: str) -> bytes:
    return bytes(map(_CHAR_TO_BYTE.__getitem__, token))
