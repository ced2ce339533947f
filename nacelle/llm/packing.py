"""Packing token sequences into fixed-length training rows by best fit decreasing.

Documents are packed where they lie, in blocks of bounded size. A block's
pieces are placed longest first, each into the open row with the least room
that still takes it; a segment tree over the possible amounts of room finds
that row in logarithmic time.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from nacelle.llm.work import python_ready



class RoomTree:
    """A segment tree over amounts of room: how many open rows have each amount."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.count = [0] * (2 * self.size)

    def add(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1

    def least_from(self, room: int) -> int | None:
        """The smallest amount of at least ``room`` that some row has."""
        node = room + self.size
        if self.count[node]:
            return room
        while node > 1:
            if not node & 1 and self.count[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node if self.count[2 * node] else 2 * node + 1
                return node - self.size
            node >>= 1
        return None


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Rows of piece numbers, no row longer than ``capacity``; lengths are 1 to ``capacity``."""
    tree, open_rows, rows = RoomTree(capacity), defaultdict(list), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        room = tree.least_from(length)
        if room is None:
            row, room = len(rows), capacity
            rows.append([])
        else:
            row = open_rows[room].pop()
            tree.add(room, -1)
        rows[row].append(piece)
        if room > length:
            open_rows[room - length].append(row)
            tree.add(room - length, 1)
    return rows


def _packed(owners: list, streams: list[np.ndarray], capacity: int, pad_id: int) -> pa.RecordBatch:
    """One block of documents as packed rows."""
    pieces = [(k, at) for k, ids in enumerate(streams) for at in range(0, len(ids), capacity)]
    lengths = np.array([min(capacity, len(streams[k]) - at) for k, at in pieces], np.int64)
    rows = best_fit(lengths, capacity)
    tokens = np.full((len(rows), capacity), pad_id, "<u4")
    positions = np.zeros((len(rows), capacity), "<u4")
    bounds, docs, offsets = [], [], []
    for r, row in enumerate(rows):
        edges = np.concatenate([[0], np.cumsum(lengths[row])])
        for piece, start, stop in zip(row, edges[:-1].tolist(), edges[1:].tolist()):
            k, at = pieces[piece]
            tokens[r, start:stop] = streams[k][at:at + stop - start]
            positions[r, start:stop] = np.arange(stop - start)
        bounds.append(edges.tolist())
        docs.append([owners[pieces[p][0]] for p in row])
        offsets.append([pieces[p][1] for p in row])
    return pa.record_batch([pa.array([x.tobytes() for x in tokens], pa.binary()), pa.array(bounds, pa.list_(pa.int32())),
                            pa.array([x.tobytes() for x in positions], pa.binary()), pa.array(docs, pa.list_(pa.int64())),
                            pa.array(offsets, pa.list_(pa.int64()))],
                           ["input_ids", "cu_seqlens", "position_ids", "doc_ids", "doc_offsets"])


def pack_sequences(encoded: DataFrame, capacity: int = 2_048, pad_id: int = 0, id_col: str = "doc_id",
                   ids_col: str = "ids", block_tokens: int = 4_000_000) -> DataFrame:
    """Rows of exactly ``capacity`` token ids that hold every token of every document once.

    ``ids_col`` has packed little-endian 32-bit ids. Each result row has
    ``input_ids`` and ``position_ids`` in the same form (positions start again
    at 0 with every segment and are 0 on padding), ``cu_seqlens`` (0 and each
    segment's end; padding follows the last), and for each segment the
    document and the token offset in it. A document longer than ``capacity``
    is cut into segments, of which only the last is shorter than a row.
    Documents without tokens take no room. Ids must be whole numbers or null.
    """
    if capacity < 1:
        raise ValueError("a row must take at least one token")
    python_ready()

    def pack(batches):
        owners, streams, held = [], [], 0
        for batch in batches:
            for owner, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(ids.as_py() or b"", "<u4")
                if len(ids):
                    owners.append(owner)
                    streams.append(ids)
                    held += len(ids)
                if held >= block_tokens:
                    yield _packed(owners, streams, capacity, pad_id)
                    owners, streams, held = [], [], 0
        if streams:
            yield _packed(owners, streams, capacity, pad_id)

    return encoded.select(F.col(id_col).cast("bigint"), F.col(ids_col)).mapInArrow(
        pack, "input_ids binary, cu_seqlens array<int>, position_ids binary, doc_ids array<bigint>, doc_offsets array<bigint>")
