"""Space-filling-curve keys of documents: neighbours along the curve are alike in wording."""

from __future__ import annotations

import numpy as np

DIMENSIONS = 3
BITS = 16
#: Letter triples are hashed to this many features before they are projected.
FEATURES = 1 << 16


def projection(seed: int = 7) -> np.ndarray:
    """Random directions that map the hashed features to the few dimensions of the curve."""
    return np.random.default_rng(seed).standard_normal((FEATURES, DIMENSIONS)).astype(np.float32)


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions along the Hilbert curve of integer cells (rows) below ``2 ** bits`` per axis."""
    x = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    q = 1 << (bits - 1)
    while q > 1:  # undo the turns of each level, from the largest cells down
        for i in range(len(x)):
            turned = (x[i] & q) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] = np.where(turned, x[0] ^ (q - 1), x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
        q >>= 1
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    key = np.zeros_like(flip)
    for b in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | (((axis ^ flip) >> b) & 1)
    return key


def document_keys(texts, directions: np.ndarray) -> np.ndarray:
    """Curve keys of texts; texts under three bytes share the middle of the space."""
    means = np.zeros((len(texts), DIMENSIONS), np.float32)
    axes = [np.ascontiguousarray(axis) for axis in directions.T]
    for i, text in enumerate(texts):
        raw = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8).astype(np.uint16)
        if len(raw) > 2:
            # 16-bit numbers wrap at FEATURES.
            triples = raw[:-2] * np.uint16(40503) + raw[1:-1] * np.uint16(30011) + raw[2:] * np.uint16(271)
            means[i] = [axis[triples].mean() for axis in axes]
    cells = np.clip((means + 1) * (1 << (BITS - 1)), 0, (1 << BITS) - 1)
    return hilbert_keys(cells)
