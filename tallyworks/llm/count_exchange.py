"""Aggregate counts of 64-bit keys across any number of blocks and return to each block the totals for its keys.

An all-to-all shuffle would produce a row count quadratic in the corpus size, and the shard of a hot key would
receive rows from every block. The exchange uses a butterfly network instead, with roughly one node per block
at each level. A node id is treated as a sequence of digits. Each level routes a key by replacing one more
digit of the node id with a digit of the key, and the receiving node sums the counts of equal keys.
After the last level each key is on exactly one node, and its total is sent back along the reverse path.
Requests (``questions``) carry keys and partial counts; responses (``answers``) carry the totals.

Regardless of scale, a node sends at most ``2**FAN_BITS`` rows, receives about as many, and holds about one
block's worth of keys. One level supports 256 blocks, two support 65,536, and so on.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyworks.llm.batches import (
    to_binary_array,
    decode_varints,
    mix64,
    sizes_to_offsets,
    encode_varints,
)
from tallyworks.partitions import compact_partitions
from tallyworks.sources.scratch import scratch_table

# Must be at most 8: a key's top byte determines its first digit, and only the remaining bytes are sent.
FAN_BITS = 8
_KEY_BYTES = 7

QUESTION = "receiver bigint, sender bigint, keys binary, counts binary"
_ANSWER = "receiver bigint, sender bigint, counts binary, n_seen bigint"


class Butterfly(NamedTuple):
    """Butterfly network topology, defined by the bit width of each level's digit."""

    widths: tuple[int, ...]

    @classmethod
    def sized_for(cls, n_blocks: int, n_tasks: int) -> "Butterfly":
        """Build the shallowest network with a node per block and, up to one level's capacity, a node per task."""
        bits = max(
            max(n_blocks - 1, 1).bit_length(), min(n_tasks.bit_length(), FAN_BITS)
        )
        n_levels = -(-bits // FAN_BITS)
        return cls(
            tuple((bits + level) // n_levels for level in reversed(range(n_levels)))
        )

    def questions(
        self, block: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build the request rows for a block. `keys` must be distinct and sorted in ascending order."""
        node = int(mix64(np.array([block], np.uint64))[0]) % (1 << sum(self.widths))
        return self._rows(0, block, node, keys >> 64 - self.widths[0], keys, counts)

    def relay(self, level: int, questions: pa.Table) -> pa.Table:
        """Aggregate the requests received by one node and forward them to `level`."""
        (keys, totals, _), node = (
            _aggregate_requests(questions),
            questions["receiver"][0].as_py(),
        )
        digits = (keys >> 8 * _KEY_BYTES - sum(self.widths[1 : level + 1])) % (
            1 << self.widths[level]
        )
        return pa.table(self._rows(level, node, node, digits, keys, totals))

    def _rows(
        self,
        level: int,
        sender: int,
        node: int,
        digits: np.ndarray,
        keys: np.ndarray,
        counts: np.ndarray,
    ) -> pa.RecordBatch:
        digits = digits.astype(np.int64)
        shift = sum(self.widths[:level])
        base = 1 << self.widths[level]
        offsets = np.flatnonzero(np.diff(digits, prepend=-1, append=base))
        return pa.record_batch(
            {
                "receiver": node
                + (digits[offsets[:-1]] - (node >> shift) % base << shift),
                "sender": np.full(len(offsets) - 1, sender),
                "keys": to_binary_array(
                    keys.view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES].ravel(),
                    offsets * _KEY_BYTES,
                ),
                "counts": encode_varints(counts, offsets),
            }
        )


def _concat_binaries(binaries: pa.ChunkedArray) -> bytes:
    return b"".join(binaries.to_numpy())


def _aggregate_requests(
    questions: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, their totals, and the index of each requested key among them."""
    key_bytes = np.frombuffer(_concat_binaries(questions["keys"]), np.uint8).reshape(
        -1, _KEY_BYTES
    )
    keys, inverse = np.unique(
        np.pad(key_bytes, ((0, 0), (0, 8 - _KEY_BYTES))).view("<u8").ravel(),
        return_inverse=True,
    )
    totals = np.zeros(len(keys), np.int64)
    np.add.at(totals, inverse, decode_varints(_concat_binaries(questions["counts"])))
    return keys, totals, inverse


def _build_responses(questions: pa.Table, totals: np.ndarray, n_seen: int) -> pa.Table:
    """Build one response per request. Only the response to the lowest sender id carries `n_seen`."""
    senders = questions["sender"].to_numpy()
    counts = encode_varints(
        totals,
        sizes_to_offsets(pc.binary_length(questions["keys"]).to_numpy() // _KEY_BYTES),
    )
    n_seen_per_row = np.where(senders == senders.min(), n_seen, 0)
    return pa.table(
        {
            "receiver": questions["receiver"],
            "sender": senders,
            "counts": counts,
            "n_seen": n_seen_per_row,
        }
    )


def _answer_requests(questions: pa.Table) -> pa.Table:
    _, totals, inverse = _aggregate_requests(questions)
    return _build_responses(questions, totals[inverse], np.count_nonzero(totals))


def _propagate_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    _, _, inverse = _aggregate_requests(questions)
    return _build_responses(
        questions, decode_totals(answers)[inverse], pc.sum(answers["n_seen"]).as_py()
    )


def decode_totals(answers: pa.Table) -> np.ndarray:
    """Decode the totals for one sender's keys, in request order."""
    return decode_varints(_concat_binaries(answers.sort_by("receiver")["counts"]))


def _exchange_level(
    butterfly: Butterfly, questions: DataFrame, level: int
) -> DataFrame:
    """Run the exchange from `level` on. Its shuffle is read twice: to forward keys and to return their totals."""
    requests_by_node = questions.groupBy("receiver")
    if level + 1 == len(butterfly.widths):
        return requests_by_node.applyInArrow(_answer_requests, _ANSWER)

    def forward_requests(requests: pa.Table) -> pa.Table:
        return butterfly.relay(level + 1, requests)

    responses = _exchange_level(
        butterfly, requests_by_node.applyInArrow(forward_requests, QUESTION), level + 1
    )
    return requests_by_node.cogroup(responses.groupBy("sender")).applyInArrow(
        _propagate_responses, _ANSWER
    )


def exchange_counts(butterfly: Butterfly, questions: DataFrame) -> DataFrame:
    """Materialize the responses to all blocks' `Butterfly.questions`. Results are deterministic under task retries.

    Each response keeps its request's ``sender``, and ``n_seen`` sums to the number of keys with a nonzero total.
    """
    return scratch_table(
        compact_partitions(_exchange_level(butterfly, questions, 0)), free_shuffles=True
    )
