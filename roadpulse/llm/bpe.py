"""Encode text to byte-level BPE token IDs, decode them, and apply edits to encoded text."""

import base64
import os
from collections.abc import Callable, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.batches import SLICE_BYTES, with_arrow_columns, text_bytes
from roadpulse.llm.prefix_encoder import PrefixEncoder
from roadpulse.llm.texts import Texts, is_space

# Pretokenization pattern applied before BPE merges. Tokens never cross pretoken boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers assigned after Unicode 16.0. The `regex` module recognizes them, but tiktoken
# treats them as symbols, so we must do the same to produce identical token IDs.
_RECENT_LETTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF3 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_RECENT_NUMBERS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_TOKEN_ID_DTYPE = np.dtype("<u4")

_ENCODING_SLICE_BYTES = 4 << 20
_MAX_CACHE_BYTES = 32 << 20


def load_ranks(filename: str, folder: str | None = None) -> dict[bytes, int]:
    """Load a file of base64 tokens and their ranks from `folder` (default: `$TOKENIZER_DIR`)."""
    with open(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], filename), "rb"
    ) as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(f"{filename} does not have a token for every byte")
    return ranks


def encode_texts(
    docs_df: DataFrame, ranks: dict[bytes, int], packed: bool = False
) -> DataFrame:
    """Tokenize each `text` in full, adding or replacing the `token_ids` and `n_tokens` columns.

    The IDs are an array or, if `packed`, a binary value of little-endian uint32s, matching the
    training shard format. No special tokens are used. Null text is treated as empty, and ties
    between merges of equal rank are resolved leftmost first.
    """
    output_ddl = f"token_ids {'BINARY' if packed else 'ARRAY<INT>'}, n_tokens BIGINT"
    encode_fn = partial(_Tokenizer.encode_column, packed=packed)
    return _apply_tokenizer(
        docs_df, ranks, encode_fn, [text_bytes()], output_ddl, _ENCODING_SLICE_BYTES
    )


def decode_ids(encoded_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode packed or array `token_ids` into a binary `decoded` column, treating null as empty.

    An out-of-vocabulary ID fails the job. Cast the column to a string to get text.
    """
    return _apply_tokenizer(
        encoded_df,
        ranks,
        _Tokenizer.decode_column,
        [F.col("token_ids")],
        "decoded BINARY",
    )


def edit_encoded(
    encoded_df: DataFrame,
    ranks: dict[bytes, int],
    start: Column,
    end: Column,
    replacement: Column,
) -> DataFrame:
    """Update `token_ids` and `n_tokens` as if the bytes from `start` to `end` had been replaced.

    Only the affected words are re-encoded, and the result matches encoding the full edited text.
    A null `start` appends, a null `end` inserts and a null `replacement` deletes.
    """
    output_ddl = f"token_ids {encoded_df.schema['token_ids'].dataType.simpleString()}, n_tokens BIGINT"
    input_cols = [
        F.col("token_ids"),
        start.cast("long"),
        end.cast("long"),
        replacement.cast("binary"),
    ]
    return _apply_tokenizer(
        encoded_df, ranks, _Tokenizer.edit_column, input_cols, output_ddl
    )


def _build_pretokenizer() -> Callable[[str], list[str]]:
    """Build a pretokenizer from `SPLIT_PATTERN` using Unicode 16.0 letter and number classes."""
    pattern = SPLIT_PATTERN
    for category, excluded in (
        (r"\p{L}", _RECENT_LETTERS),
        (r"\p{N}", _RECENT_NUMBERS),
    ):
        ranges = regex.sub(
            r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), excluded
        )
        pattern = pattern.replace(category, f"[{category}--[{ranges}]]")
    return regex.compile(pattern, regex.VERSION1).findall


def _apply_tokenizer(
    df: DataFrame,
    ranks: dict[bytes, int],
    method: Callable,
    input_cols: Sequence[Column],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(ranks)
    return with_arrow_columns(
        df,
        input_cols,
        output_ddl,
        lambda: partial(method, _Tokenizer(broadcast_ranks.value)),
        slice_bytes,
    )


class _Tokenizer:
    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._encoder = PrefixEncoder(ranks)
        self._split = _build_pretokenizer()
        self._words = pa.array([], pa.large_binary())
        self._encodings = pa.array([], pa.list_(pa.int32()))

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )

    def encode(self, text: bytes) -> list[int]:
        ids = []
        for pretoken in self._split(text.decode("utf-8", "surrogateescape")):
            ids += self._encoder.encode(pretoken.encode("utf-8", "surrogateescape"))
        return ids

    def encode_column(
        self, values: pa.Array, packed: bool
    ) -> tuple[pa.Array, np.ndarray]:
        texts = Texts.of(values)
        boundaries = _find_pretoken_boundaries(texts)
        words = _to_binary_array(texts.data, boundaries).dictionary_encode()
        encoded_words = self._encode_distinct(words.dictionary).take(words.indices)
        row_offsets = encoded_words.offsets.to_numpy()[
            boundaries.searchsorted(texts.offsets)
        ]
        return _build_token_id_column(
            encoded_words.values.to_numpy(), row_offsets, packed
        )

    def decode_column(self, values: pa.Array) -> list[pa.Array]:
        ids, row_offsets = _flatten_token_ids(values)
        tokens = self._decode(ids)
        return [_to_binary_array(tokens.data, tokens.offsets[row_offsets])]

    def edit_column(
        self, values: pa.Array, *edits: pa.Array
    ) -> tuple[pa.Array, np.ndarray]:
        ids, row_offsets = _flatten_token_ids(values)
        rows = zip(
            np.split(ids, row_offsets[1:-1]),
            *(col.to_pylist() for col in edits),
            strict=True,
        )
        edited = [self._edit(*row) for row in rows]
        row_offsets = np.cumsum([0, *map(len, edited)])
        return _build_token_id_column(
            np.concatenate(edited), row_offsets, not pa.types.is_list(values.type)
        )

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        """Encode words using a per-task cache, sorting cache misses to reuse shared prefixes."""
        if self._words.nbytes + self._encodings.nbytes > _MAX_CACHE_BYTES:
            self._words, self._encodings = self._words[:0], self._encodings[:0]
        uncached_words = words.filter(pc.invert(pc.is_in(words, self._words))).sort()
        encoded = pa.array(
            map(self.encode, uncached_words.to_pylist()), self._encodings.type
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._encodings = pa.concat_arrays([self._encodings, encoded])
        return self._encodings.take(pc.index_in(words, self._words))

    def _edit(
        self,
        ids: np.ndarray,
        start: int | None,
        end: int | None,
        replacement: bytes | None,
    ):
        tokens = self._decode(ids)
        text = tokens.data.tobytes()
        size = len(tokens.data)
        start = size if start is None else min(max(start, 0), size)
        end = start if end is None else min(max(end, start), size)
        boundaries = _find_pretoken_boundaries(Texts(tokens.data, np.array([0, size])))
        # A boundary remains valid if the byte before it and the two bytes after it are unchanged.
        span_start = boundaries[max(boundaries.searchsorted(start - 1) - 1, 0)]
        span_end = boundaries[boundaries.searchsorted(min(end + 1, size))]
        span_ids = self.encode(
            text[span_start:start] + (replacement or b"") + text[end:span_end]
        )
        token_start, token_end = tokens.offsets.searchsorted([span_start, span_end])
        return np.concatenate(
            [ids[:token_start], np.array(span_ids, ids.dtype), ids[token_end:]]
        )

    def _decode(self, ids: np.ndarray) -> Texts:
        in_range = len(ids) == 0 or 0 <= ids.min() <= ids.max() < len(self._tokens)
        if not in_range or (tokens := self._tokens.take(ids)).null_count:
            raise ValueError("a token id is not in the vocabulary")
        return Texts.of(tokens)


def _find_pretoken_boundaries(texts: Texts) -> np.ndarray:
    """Find offsets that always start a pretoken, so words between them tokenize independently.

    Boundaries fall before the last character of a whitespace run within a text, and after ASCII
    words.
    """
    data = texts.data
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_letter = ((data | 0x20) - np.uint8(ord("a"))) < 26
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    space_offsets = np.flatnonzero(is_space(data[:-1]))
    is_boundary[space_offsets] |= ~_IS_WHITESPACE_LEAD_BYTE[data[1:][space_offsets]]
    is_boundary[texts.offsets - 1] = False
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _build_token_id_column(
    ids: np.ndarray, row_offsets: np.ndarray, packed: bool
) -> tuple[pa.Array, np.ndarray]:
    if packed:
        values = _to_binary_array(
            ids.view(_TOKEN_ID_DTYPE),
            row_offsets.astype(np.int64) * _TOKEN_ID_DTYPE.itemsize,
        )
    else:
        values = pa.ListArray.from_arrays(row_offsets.astype(np.int32), ids)
    return values, np.diff(row_offsets)


def _flatten_token_ids(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a token ID column into a single array and return it with the row offsets."""
    if pa.types.is_list(values.type):
        lengths = pc.list_value_length(values).fill_null(0).to_numpy()
        return values.flatten().fill_null(-1).to_numpy(), np.concatenate(
            [[0], np.cumsum(lengths)]
        )
    packed = Texts.of(values)
    if (packed.offsets % _TOKEN_ID_DTYPE.itemsize).any():
        raise ValueError("packed token ids must take four bytes each")
    return packed.data.view(_TOKEN_ID_DTYPE), packed.offsets // _TOKEN_ID_DTYPE.itemsize
