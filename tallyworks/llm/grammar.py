"""Re-Pair grammar compression of one shard of token ids (Larsson and Moffat, 2000).

Frequent pairs of adjacent symbols are repeatedly replaced by new symbols. Each pass replaces
all frequent pairs at once. Where two overlap, the more frequent one takes priority, as it would
with sequential replacement.
"""

import struct
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np

from tallyworks.llm.batches import sizes_to_offsets

# Storing a rule costs two symbols and a length, so it only saves space with four or more uses.
MIN_PAIR_COUNT = 4
# Stop after the first pass that shortens the sequence by less than this fraction.
MIN_GAIN = 0.02
# 2**64 divided by the golden ratio, for multiplicative hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# Packed array header: value count and bit width.
_HEADER_FORMAT = "<QB"


def _find_frequent_pairs(pairs: np.ndarray) -> np.ndarray:
    """Return the pairs that occur at least `MIN_PAIR_COUNT` times, most frequent first."""
    sorted_pairs = np.sort(pairs)
    # A pair that occurs n times contributes n - MIN_PAIR_COUNT + 1 entries; infrequent pairs contribute none.
    repeats = sorted_pairs[MIN_PAIR_COUNT - 1 :][
        sorted_pairs[MIN_PAIR_COUNT - 1 :] == sorted_pairs[: 1 - MIN_PAIR_COUNT]
    ]
    if not len(repeats):
        return repeats
    starts = np.concatenate([[0], np.flatnonzero(repeats[1:] != repeats[:-1]) + 1])
    return repeats[starts][
        np.argsort(-np.diff(starts, append=len(repeats)), kind="stable")
    ]


def _lookup_pair_ranks(pairs: np.ndarray, frequent_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's index in `frequent_pairs`, or ``len(frequent_pairs)`` if absent.

    On a hash collision, the less frequent pair is treated as absent and deferred to the next pass.
    """
    bits = len(frequent_pairs).bit_length() + 3
    missing_rank = len(frequent_pairs)

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return (values * _GOLDEN_RATIO_64 >> 64 - bits).view(np.int64)

    hash_table = np.full(1 << bits, missing_rank, np.int32)
    np.minimum.at(
        hash_table,
        hash_to_slots(frequent_pairs),
        np.arange(missing_rank, dtype=np.int32),
    )
    ranks = hash_table.take(hash_to_slots(pairs))
    return np.maximum(
        ranks,
        (frequent_pairs.take(ranks, mode="clip") != pairs) * np.int32(missing_rank),
    )


def _replace_pairs(
    sequence: np.ndarray, next_symbol: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass and return the shortened sequence and the pair that each new symbol expands to."""
    width, pair_dtype = (16, np.uint32) if next_symbol <= 1 << 16 else (32, np.uint64)
    pairs = sequence[:-1].astype(pair_dtype, copy=False) << width | sequence[1:]
    frequent_pairs = _find_frequent_pairs(pairs)
    if not len(frequent_pairs):
        return sequence, np.empty((0, 2), np.uint32)
    ranks = _lookup_pair_ranks(pairs, frequent_pairs)
    # All pairs in a run of one symbol have the same rank, so break ties in favor of even positions.
    priority = ranks * 2
    priority[1::2] += 1
    is_selected = ranks < len(frequent_pairs)
    is_selected[1:] &= priority[1:] < priority[:-1]
    is_selected[:-1] &= priority[:-1] < priority[1:]
    positions = np.flatnonzero(is_selected)
    selected_ranks = ranks.take(positions).astype(np.int64)
    meets_min_count = (
        np.bincount(selected_ranks, minlength=len(frequent_pairs)) >= MIN_PAIR_COUNT
    )
    should_replace = meets_min_count.take(selected_ranks)
    positions = positions[should_replace]
    selected_ranks = selected_ranks[should_replace]
    replaced = sequence.copy()
    keep_mask = np.ones(len(sequence), bool)
    replaced[positions] = (
        next_symbol - 1 + np.cumsum(meets_min_count, dtype=np.uint32)
    ).take(selected_ranks)
    keep_mask[positions + 1] = False
    rules = np.column_stack(
        np.divmod(frequent_pairs[meets_min_count], 1 << width)
    ).astype(np.uint32)
    return replaced.take(np.flatnonzero(keep_mask)), rules


def _pack(values: np.ndarray) -> bytes:
    """Pack values as a header, then byte planes (least significant first), then a bit plane per remaining bit."""
    bits = int(values.max(initial=0)).bit_length()
    planes = [(values >> shift).astype(np.uint8) for shift in range(0, bits - 7, 8)]
    planes += [
        np.packbits(values & 1 << bit > 0) for bit in range(bits - bits % 8, bits)
    ]
    return b"".join([struct.pack(_HEADER_FORMAT, len(values), bits), *planes])


def _unpack(data: bytes) -> np.ndarray:
    count, bits = struct.unpack_from(_HEADER_FORMAT, data)
    planes = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    byte_planes, bit_planes = np.split(planes, [bits // 8 * count])
    values = np.zeros(count, np.uint32)
    for byte_index, plane in enumerate(byte_planes.reshape(bits // 8, count)):
        values |= plane.astype(np.uint32) << 8 * byte_index
    for bit, plane in enumerate(
        bit_planes.reshape(bits % 8, (count + 7) // 8), start=bits - bits % 8
    ):
        values |= np.unpackbits(plane, count=count).astype(np.uint32) << bit
    return values


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence of symbols and the rules that expand it.

    The lowest symbols map to the token ids in `terminals`. The rest are nonterminals, each expanding to
    two symbols stored in `rules`. `expansions` holds the expanded length of each symbol, in token ids.
    """

    terminals: np.ndarray
    rules: np.ndarray
    expansions: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> "Grammar":
        """Compress an array of unsigned token ids."""
        is_used = np.bincount(ids) > 0
        terminals = np.flatnonzero(is_used)
        sequence = (np.cumsum(is_used) - 1).astype(np.uint32).take(ids)
        rules = np.empty(0, np.uint32)
        expansions = np.ones(len(terminals), np.int64)
        while True:
            previous_length = len(sequence)
            sequence, new_rules = _replace_pairs(sequence, len(expansions))
            rules = np.append(rules, new_rules)
            expansions = np.append(expansions, expansions[new_rules].sum(axis=1))
            if len(sequence) >= previous_length * (1 - MIN_GAIN):
                return cls(terminals, rules, expansions, sequence)

    def to_columns(self) -> dict[str, bytes]:
        """Serialize each array, bit-packed to the width of its largest value."""
        return {field.name: _pack(getattr(self, field.name)) for field in fields(self)}

    @classmethod
    def from_columns(cls, columns: dict[str, bytes]) -> "Grammar":
        """Deserialize the output of `to_columns`."""
        return cls(*(_unpack(columns[field.name]) for field in fields(cls)))

    @cached_property
    def _offsets(self) -> np.ndarray:
        return sizes_to_offsets(self.expansions.take(self.sequence))

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, expanding only the symbols that overlap that range."""
        first = np.searchsorted(self._offsets, start, "right") - 1
        last = np.searchsorted(self._offsets, stop)
        base_offset = self._offsets[first]
        n_terminals = len(self.terminals)
        expanded = np.empty(self._offsets[last] - base_offset, np.uint32)
        symbols = self.sequence[first:last]
        positions = self._offsets[first:last] - base_offset
        while len(symbols):
            # Each nonterminal is overwritten by its left child until the position holds a terminal.
            expanded[positions] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= n_terminals)
            children = self.rules.reshape(-1, 2).take(
                symbols.take(nonterminal_indices).astype(np.int64) - n_terminals, axis=0
            )
            positions = positions.take(nonterminal_indices).repeat(2)
            positions[1::2] += self.expansions.take(children[:, 0])
            symbols = children.ravel()
        return self.terminals.astype(np.uint32).take(
            expanded[start - base_offset : stop - base_offset]
        )
