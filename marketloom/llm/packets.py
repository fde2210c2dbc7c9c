"""Serialize tables of small integers as compressed packets for shuffling and storage.

An n-gram and its count take about five bytes in a packet, while a Spark row costs several times as
much in space and time. Each task therefore emits all its rows for a shard as one binary value.
Spark still handles partitioning, shuffling and storage. Tables are arrays of shape (columns, rows).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard

from marketloom.llm.arrays import distinct

PACKET_SCHEMA = "shard long, sender long, payload binary"

# Minimum row count at which it pays to entropy-code each byte plane of each column separately.
_OWN_CODE_ROWS = 256


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress equal-length integer columns, grouping bytes into planes by significance."""
    byte_widths, planes = [], []
    for column in columns:
        unsigned = np.ascontiguousarray(column, "<i8").view("<u8")
        byte_widths.append(max(1, (int(unsigned.max(initial=0)).bit_length() + 7) // 8))
        planes.extend(
            np.ascontiguousarray(
                unsigned.view(np.uint8).reshape(-1, 8).T[: byte_widths[-1]]
            )
        )
    compressor = zstandard.ZstdCompressor(1).compressobj(sum(map(len, planes)))
    chunks = [bytes(byte_widths)]
    for plane in planes:
        chunks.append(compressor.compress(plane))
        if len(plane) >= _OWN_CODE_ROWS:
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack(payload: bytes, num_columns: int) -> np.ndarray:
    """Decompress a payload produced by ``pack`` into its ``num_columns`` columns."""
    byte_widths = payload[:num_columns]
    content = zstandard.decompress(payload[num_columns:])
    num_rows = len(content) // sum(byte_widths)
    planes = iter(np.frombuffer(content, np.uint8).reshape(sum(byte_widths), num_rows))
    columns = np.zeros((num_columns, num_rows, 8), np.uint8)
    for column, byte_width in zip(columns, byte_widths):
        for byte_index in range(byte_width):
            column[:, byte_index] = next(planes)
    return columns.view("<i8")[..., 0]


def sort_keys(columns: np.ndarray, spare_bits: int = 0) -> np.ndarray:
    """Encode each row as an order-preserving integer key, reserving ``spare_bits`` if possible."""
    keys = np.zeros(columns.shape[1], np.int64)
    for column in columns:
        if column.view(np.uint64).max(initial=0) >> 31:
            column = distinct(column)[1]
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >> (63 - spare_bits):
            keys = distinct(keys)[1]
        keys = keys * radix + column
    return keys


def find_rows(sorted_table: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each row of ``queries`` in ``sorted_table``, or -1 if not found."""
    table_keys, query_keys = np.split(
        sort_keys(np.hstack([sorted_table, queries])), [sorted_table.shape[1]]
    )
    indices = np.searchsorted(table_keys, query_keys)
    return np.where(np.append(table_keys, -1)[indices] == query_keys, indices, -1)
