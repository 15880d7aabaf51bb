"""Static range asymmetric numeral system (rANS) for runs of token ids.

One frequency table serves all blocks of a run.  Each block is coded on its
own by many interleaved states, one array operation stepping them together,
so blocks decode in parallel and in any order.  The directory in front of the
blocks holds, for each, where it begins, its length and its checksum.

Layout, little-endian: magic, counts, table, directory, blocks; a block is its
final states followed by its 32-bit words in decoding order.
"""

from __future__ import annotations

import struct
from zlib import compress as deflate
from zlib import crc32
from zlib import decompress as inflate

import numpy as np

MAGIC = b"TOKRANS1"
SCALE_BITS = 20
LANES = 1024
BLOCK_IDS = 1 << 18
_HEAD = struct.Struct("<8sQIII")
_LOWEST = np.uint64(1 << 31)
_SCALE = np.uint64(SCALE_BITS)
_WORD = np.uint64(32)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, each at least 1, summing to 2**SCALE_BITS."""
    symbols, counts = np.unique(ids, return_counts=True)
    if len(symbols) > 1 << SCALE_BITS:
        raise ValueError(f"{len(symbols)} distinct ids do not fit a table of {1 << SCALE_BITS}")
    total = 1 << SCALE_BITS
    # One unit for each id, the rest in proportion; what rounding leaves goes to the most frequent.
    share = 1 + (counts * float(total - len(symbols)) / max(1, counts.sum())).astype(np.int64)
    share[np.argmax(counts)] += total - share.sum()
    return symbols.astype(np.uint32), share.astype(np.uint32)


def _encode_block(slots: np.ndarray, shares: np.ndarray, begins: np.ndarray) -> bytes:
    states = np.full(LANES, _LOWEST, np.uint64)
    words = []
    for low in range((len(slots) - 1) // LANES * LANES, -1, -LANES):
        step = slots[low : low + LANES]
        share, x = shares[step], states[: len(step)]
        full = x >= share << (np.uint64(63) - _SCALE)
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> _WORD, x)
        whole = x // share
        states[: len(step)] = (whole << _SCALE) + (x - whole * share) + begins[step]
    return states.tobytes() + b"".join(w.tobytes() for w in reversed(words))


def _decode_block(block: bytes, n: int, of_slot: np.ndarray, shares: np.ndarray, begins: np.ndarray) -> np.ndarray:
    states = np.frombuffer(block, np.uint64, LANES).copy()
    words = np.frombuffer(block, np.uint32, offset=LANES * 8).astype(np.uint64)
    out, at = np.empty(n, np.uint32), 0
    mask = np.uint64((1 << SCALE_BITS) - 1)
    for low in range(0, n, LANES):
        x = states[: min(LANES, n - low)]
        slot = x & mask
        symbol = of_slot[slot]
        out[low : low + LANES] = symbol
        x = shares[symbol] * (x >> _SCALE) + slot - begins[symbol]
        empty = np.flatnonzero(x < _LOWEST)
        x[empty] = x[empty] << _WORD | words[at : at + len(empty)]
        at += len(empty)
        states[: len(x)] = x
    return out


def _table_arrays(shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    wide = shares.astype(np.uint64)
    return wide, np.cumsum(wide, dtype=np.uint64) - wide


def compress(ids: np.ndarray) -> bytes:
    """Encode a run of 32-bit ids."""
    if not len(ids):
        return _HEAD.pack(MAGIC, 0, 0, 0, 0)
    symbols, shares = frequency_table(ids)
    wide, begins = _table_arrays(shares)
    slots = np.searchsorted(symbols, ids)
    blocks = [_encode_block(slots[i : i + BLOCK_IDS], wide, begins) for i in range(0, len(ids), BLOCK_IDS)]
    directory = np.array([(len(b), crc32(b)) for b in blocks], np.uint32)
    table = deflate(np.concatenate([np.diff(symbols, prepend=np.uint32(0)), shares]).tobytes(), 1)
    head = _HEAD.pack(MAGIC, len(ids), len(table), len(symbols), len(blocks))
    return b"".join([head, table, directory.tobytes(), *blocks])


def decompress(data: bytes) -> np.ndarray:
    """The ids of a run; raises ValueError where a block fails its checksum."""
    magic, n, table_size, n_symbols, n_blocks = _HEAD.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a run of compressed ids")
    if not n:
        return np.zeros(0, np.uint32)
    at = _HEAD.size + table_size
    table = np.frombuffer(inflate(data[_HEAD.size : at]), np.uint32)
    directory = np.frombuffer(data, np.uint32, 2 * n_blocks, at).reshape(-1, 2)
    symbols = np.cumsum(table[:n_symbols], dtype=np.uint32)
    wide, begins = _table_arrays(table[n_symbols:])
    of_slot = np.repeat(np.arange(n_symbols, dtype=np.uint32), table[n_symbols:])
    at, parts = at + 8 * n_blocks, []
    for i, (size, checksum) in enumerate(directory.tolist()):
        block = data[at : at + size]
        if crc32(block) != checksum:
            raise ValueError(f"block {i} is damaged")
        parts.append(symbols[_decode_block(block, min(BLOCK_IDS, n - i * BLOCK_IDS), of_slot, wide, begins)])
        at += size
    return np.concatenate(parts)
