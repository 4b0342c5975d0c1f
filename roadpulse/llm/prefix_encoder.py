"""Byte-pair encoding (BPE) by dynamic programming over the prefixes of a piece of text.

A token sequence is the encoding of its bytes if and only if every adjacent pair is valid, meaning
that encoding the pair alone yields the same two tokens. Each prefix therefore has exactly one valid
last token: the one that ends there and forms a valid pair with the preceding prefix's last token.
"""

from functools import lru_cache, partial

_NO_RANK = 1 << 62
_MAX_CACHED_PAIRS = 1 << 18


class PrefixEncoder:
    """Incremental BPE encoder that stores a byte string and the last token of each of its prefixes.

    Entries never depend on later bytes. Appending adds one entry per byte, and an edit only
    recomputes the entries from the first changed byte onward.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._may_follow = lru_cache(_MAX_CACHED_PAIRS)(
            partial(_is_valid_token_pair, ranks)
        )
        self._piece = b""
        self._last_tokens = [b""]

    def append(self, suffix: bytes) -> None:
        ranks = self._ranks
        is_valid_pair = self._may_follow
        last_tokens = self._last_tokens
        piece = self._piece = self._piece + suffix
        for end in range(len(last_tokens), len(piece) + 1):
            for start in range(end - 1, -1, -1):
                token = piece[start:end]
                if token in ranks and is_valid_pair(last_tokens[start], token):
                    break
            last_tokens.append(token)

    def truncate(self, length: int) -> None:
        self._piece = self._piece[:length]
        del self._last_tokens[length + 1 :]

    def ids(self) -> list[int]:
        """Return the current piece's token ids by backtracking through the prefix table."""
        if self._piece and self._piece in self._ranks:
            return [self._ranks[self._piece]]
        ids, end = [], len(self._piece)
        while end:
            token = self._last_tokens[end]
            ids.append(self._ranks[token])
            end -= len(token)
        ids.reverse()
        return ids

    def encode(self, piece: bytes) -> list[int]:
        """Encode `piece`, reusing table entries for its common prefix with the previous piece."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        prefix_len = min(len(piece), len(self._piece))
        diff_bits = int.from_bytes(piece[:prefix_len], "big") ^ int.from_bytes(
            self._piece[:prefix_len], "big"
        )
        prefix_len -= (diff_bits.bit_length() + 7) // 8
        self.truncate(prefix_len)
        self.append(piece[prefix_len:])
        return self.ids()


def _is_valid_token_pair(ranks: dict[bytes, int], left: bytes, right: bytes) -> bool:
    """Return whether BPE encodes `left + right` as exactly these tokens. `left` may be empty."""
    pair_bytes, get_rank = left + right, ranks.get
    boundaries = list(range(len(pair_bytes) + 1))
    # merge_ranks[i] is the rank of the token formed by removing boundaries[i].
    merge_ranks = [
        _NO_RANK,
        *[get_rank(pair_bytes[i - 1 : i + 1], _NO_RANK) for i in boundaries[1:-1]],
        _NO_RANK,
    ]
    while (min_rank := min(merge_ranks)) != _NO_RANK:
        idx = merge_ranks.index(min_rank)
        if boundaries[idx] == len(left):
            return False
        del boundaries[idx], merge_ranks[idx]
        if idx > 1:
            merge_ranks[idx - 1] = get_rank(
                pair_bytes[boundaries[idx - 2] : boundaries[idx]], _NO_RANK
            )
        if idx < len(boundaries) - 1:
            merge_ranks[idx] = get_rank(
                pair_bytes[boundaries[idx - 1] : boundaries[idx + 1]], _NO_RANK
            )
    return len(boundaries) == (3 if left else 2)
