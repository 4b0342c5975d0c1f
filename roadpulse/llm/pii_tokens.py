"""Tokenize texts and build the features and edges for a skip-chain CRF."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadpulse.llm.skip_chain import TokenGraph
from roadpulse.llm.texts import ByteRanges, Texts, hash_ranges, mix64


def _build_byte_class_table(*char_groups: str) -> np.ndarray:
    """Build a lookup table from each byte to its 1-based group index, or 0 if it is in no group."""
    classes = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(char_groups, 1):
        classes[list(chars.encode())] = class_id
    return classes


def _case_class(character: str) -> int:
    return _DIGIT if character.isdigit() else _UPPER if character.isupper() else _LOWER


_LOWER, _UPPER, _DIGIT = range(3)
_CASE_OF_CODE_POINT = np.array(
    [_case_class(chr(code_point)) for code_point in range(0x800)], np.uint8
)

_ALPHANUMERIC, _CONNECTOR = 1, 2
_TOKEN_BYTE_CLASSES = _build_byte_class_table(
    string.ascii_letters + string.digits, ".-/@_"
)
_TOKEN_BYTE_CLASSES[0x80:] = _ALPHANUMERIC
_SEPARATOR_CLASSES = _build_byte_class_table(
    " ", "\n", ".", ",", ":", "!?", "(", ")", "+", "#", "'\""
)
_NUM_SEPARATOR_CLASSES = 13
_LENGTH_CLASSES = np.array([0, 0, 1, 2, 3, 4, 4, 4, 5, 6, 7, 8, 9, 10])

_NUM_SHAPES = 3 * 3 * 3 * 11 + 1
_NUM_GAP_CLASSES = 2 * _NUM_SEPARATOR_CLASSES**2


@dataclass(frozen=True)
class Tokens:
    """Alphanumeric runs, optionally joined by single connectors (`.`, `-`, `/`, `@` or `_`).

    `keys` are token hashes that ignore ASCII case and connectors. `shapes` encode the case of the
    first and last characters, the connector count and the length. `gaps` encode the first and last
    separator bytes between a token and the previous one, and whether there are more than two.
    """

    runs: ByteRanges
    keys: np.ndarray
    cases: np.ndarray
    shapes: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Tokens":
        data = texts.data
        byte_classes = _TOKEN_BYTE_CLASSES.take(data)
        is_alnum = byte_classes == _ALPHANUMERIC
        # Treat characters with these UTF-8 lead bytes as punctuation, e.g. curly quotes and dashes.
        for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
            is_alnum.put(
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(width),
                False,
                mode="clip",
            )
        is_connector = np.zeros(len(data) + 1, bool)
        is_connector[1:-2] = (
            (byte_classes[1:-1] == _CONNECTOR) & is_alnum[:-2] & is_alnum[2:]
        )
        is_connector[texts.offsets] = is_connector[texts.offsets - 1] = False
        runs = texts.runs(is_alnum | is_connector[:-1])

        connector_offsets = np.flatnonzero(is_connector)
        connector_counts = np.bincount(
            runs.starts.searchsorted(connector_offsets) - 1, minlength=len(runs.starts)
        )
        total_removed = np.cumsum(connector_counts)
        normalized = np.delete(texts.lowered().data, connector_offsets)
        keys = hash_ranges(
            normalized,
            runs.starts - total_removed + connector_counts,
            runs.ends - total_removed,
        )

        cases = _case_at(data, runs.starts)
        length_classes = _LENGTH_CLASSES.take(runs.ends - runs.starts, mode="clip")
        shapes = (
            (length_classes * 3 + np.minimum(connector_counts, 2)) * 3
            + _case_at(data, runs.ends - 1)
        ) * 3
        gap_start_classes = np.roll(
            _SEPARATOR_CLASSES[data.take(runs.ends, mode="clip")], 1
        )
        gaps = (
            gap_start_classes.astype(np.intp) * _NUM_SEPARATOR_CLASSES
            + _SEPARATOR_CLASSES[data[runs.starts - 1]]
        )
        gaps = 2 * gaps + (runs.starts - np.roll(runs.ends, 1) > 2)
        gaps[_first_token_indices(runs)] = _NUM_GAP_CLASSES - 1
        return cls(runs, keys, cases, shapes + cases, gaps)


@dataclass(frozen=True)
class Vocabulary:
    """Token keys with dedicated features. `is_everyday` flags common, usually lowercase words."""

    keys: np.ndarray
    is_everyday: np.ndarray

    @classmethod
    def of(cls, tokens: Tokens, max_size: int, min_documents: int) -> "Vocabulary":
        """Build a vocabulary of up to `max_size` words with the highest document frequency."""
        table = pa.table(
            {
                "key": tokens.keys,
                "text": tokens.runs.owners(),
                "lower": tokens.cases == _LOWER,
            }
        ).filter(tokens.cases != _DIGIT)
        word_stats = table.group_by("key").aggregate(
            [("text", "count_distinct"), ("lower", "mean")]
        )
        word_stats = word_stats.filter(pc.field("text_count_distinct") >= min_documents)
        word_stats = word_stats.sort_by(
            [("text_count_distinct", "descending"), ("key", "ascending")]
        )[:max_size]
        return cls(
            word_stats["key"].to_numpy(), word_stats["lower_mean"].to_numpy() > 0.5
        )

    def feature_count(self) -> int:
        return sum(self._template_sizes())

    def graph(self, tokens: Tokens) -> TokenGraph:
        """Build features from each token and its neighbours, and skip edges between matching tokens.

        Each token that starts with an uppercase letter or digit and is not a common word is linked
        to the first such token with the same key. This star topology needs one edge per token and
        keeps any two mentions at most two edges apart.
        """
        oov_id = len(self.keys)
        word_ids = (
            pc.index_in(tokens.keys, pa.array(self.keys)).fill_null(oov_id).to_numpy()
        )
        text_starts = _first_token_indices(tokens.runs)

        def shift(values: np.ndarray, offset: int, fill_value: int) -> np.ndarray:
            shifted = np.roll(values, offset)
            shifted[text_starts if offset > 0 else text_starts - 1] = fill_value
            return shifted

        prev_word_ids = shift(word_ids, 1, oov_id)
        is_adjacent_repeat = (shift(tokens.keys, 1, 0) == tokens.keys) | (
            shift(tokens.keys, -1, 0) == tokens.keys
        )
        templates = [
            word_ids * 3 + tokens.cases,
            prev_word_ids * 3 + tokens.cases,
            shift(prev_word_ids, 1, oov_id) * 3 + tokens.cases,
            shift(word_ids, -1, oov_id) * 3 + tokens.cases,
            tokens.shapes * 2 + is_adjacent_repeat,
            shift(tokens.shapes, 1, _NUM_SHAPES - 1),
            shift(tokens.shapes, -1, _NUM_SHAPES - 1),
            tokens.gaps * 3 + tokens.cases,
            shift(tokens.gaps, -1, _NUM_GAP_CLASSES - 1) * 3 + tokens.cases,
        ]
        features = (
            np.stack(templates) + np.cumsum([0, *self._template_sizes()[:-1]])[:, None]
        )

        has_min_length = tokens.runs.ends - tokens.runs.starts > np.where(
            tokens.cases == _DIGIT, 5, 1
        )
        is_common_word = np.append(self.is_everyday, False)[word_ids]
        candidates = np.flatnonzero(
            (tokens.cases != _LOWER)
            & has_min_length
            & ~is_common_word
            & ~is_adjacent_repeat
        )
        group_keys = tokens.keys[candidates] ^ mix64(
            tokens.runs.owners()[candidates].astype(np.uint64)
        )
        _, first_indices, group_ids = np.unique(
            group_keys, return_index=True, return_inverse=True
        )
        first_mentions = candidates[first_indices][group_ids]
        repeat_indices = np.flatnonzero(first_mentions != candidates)
        repeat_indices = repeat_indices[
            np.argsort(first_mentions[repeat_indices], kind="stable")
        ]
        return TokenGraph(
            features,
            text_starts,
            first_mentions[repeat_indices],
            candidates[repeat_indices],
        )

    def _template_sizes(self) -> list[int]:
        return (
            [3 * (len(self.keys) + 1)] * 4
            + [2 * _NUM_SHAPES, _NUM_SHAPES, _NUM_SHAPES]
            + [3 * _NUM_GAP_CLASSES] * 2
        )


def _first_token_indices(token_ranges: ByteRanges) -> np.ndarray:
    """Return the index of each text's first token, skipping texts with no tokens."""
    return token_ranges.bounds[:-1][np.diff(token_ranges.bounds) > 0]


def _case_at(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the case class of the 1- or 2-byte character starting at each offset, else `_LOWER`."""
    code_points = data[offsets].astype(np.intp)
    non_ascii = np.flatnonzero(code_points >= 0x80)
    decoded = (code_points[non_ascii] & 0x1F) << 6 | data.take(
        offsets[non_ascii] + 1, mode="clip"
    ) & 0x3F
    code_points[non_ascii] = np.where(code_points[non_ascii] >> 5 == 0b110, decoded, 0)
    return _CASE_OF_CODE_POINT[code_points]
