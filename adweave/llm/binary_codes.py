"""Binary codes for vectors using iterative quantization (Gong and Lazebnik, 2011).

Each code is split into substrings, one key per hash table, as in multi-index hashing (Norouzi,
Punjani and Fleet, 2012): codes whose Hamming distance is less than the number of tables are
guaranteed to collide in at least one.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

# Number of leading substrings stored with each table entry, to prune pairs by Hamming distance.
HEAD_TABLES = 8

_BITS_PER_ROTATION = 64
_ITERATIONS = 30
_MAX_ROTATIONS = 128
_NUM_CALIBRATION_PAIRS = 4_000

# Centring balances the bits, but a centre too close to the vectors would separate near-duplicates.
_MAX_CENTRE_NORM = 0.8


@dataclass(frozen=True)
class BinaryQuantizer:
    """Maps unit vectors to binary codes.

    Attributes:
        centre: Offset subtracted from each vector before projection.
        planes: Projection matrix, one column per bit: principal components times learned rotations.
        width: Bits per substring.
        radius: Assumed maximum Hamming distance between the leading substrings of similar vectors.
    """

    centre: np.ndarray
    planes: np.ndarray
    width: int
    radius: int = 0

    @property
    def tables(self) -> int:
        return self.planes.shape[1] // self.width

    def substrings(self, vectors: np.ndarray) -> np.ndarray:
        """Encode unit ``vectors`` as substrings, one row per vector and one column per table."""
        bits = (vectors - self.centre) @ self.planes[:, : self.tables * self.width] > 0
        return bits.reshape(len(vectors), self.tables, self.width) @ (
            1 << np.arange(self.width)
        )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero ``vectors`` to unit length, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that reduces the binary quantization error of the centred ``points``."""
    rotation, _ = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.where(points @ rotation > 0, 1.0, -1.0))
        rotation = u @ vt
    return rotation


def fit_quantizer(
    vectors: np.ndarray, width: int, min_cosine: float, recall: float
) -> BinaryQuantizer:
    """Fit a quantizer on a sample of unit vectors, with codes long enough to reach ``recall``.

    Randomly initialized rotations are added until that fraction of calibration pairs, whose
    similarity is exactly ``min_cosine``, collide in at least one table. If the rotation limit is
    reached first, the substring width is reduced.
    """
    rng = np.random.default_rng(0)
    mean = vectors.mean(axis=0)
    centre = mean * _MAX_CENTRE_NORM / max(np.linalg.norm(mean), _MAX_CENTRE_NORM)
    centred = vectors - centre
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[
        :, -_BITS_PER_ROTATION:
    ]
    projected = centred @ components
    anchors, positives = _make_calibration_pairs(vectors, min_cosine, rng)

    quantizer = BinaryQuantizer(centre, np.empty((vectors.shape[1], 0)), width)
    while True:
        diff_bits = quantizer.substrings(anchors) ^ quantizer.substrings(positives)
        if (diff_bits == 0).any(axis=1).mean() >= recall:
            break
        num_rotations = quantizer.planes.shape[1] // components.shape[1]
        if num_rotations < _MAX_ROTATIONS:
            new_planes = [
                components @ learn_rotation(projected, rng)
                for _ in range(1 + num_rotations // 4)
            ]
            quantizer = replace(
                quantizer, planes=np.hstack([quantizer.planes, *new_planes])
            )
        elif quantizer.width > 1:
            quantizer = replace(quantizer, width=quantizer.width - 1)
        else:
            raise ValueError(
                f"no code finds {recall:.1%} of the pairs at cosine {min_cosine}"
            )
    distances = np.bitwise_count(diff_bits[:, :HEAD_TABLES]).sum(axis=1)
    return replace(quantizer, radius=int(distances.max()))


def _make_calibration_pairs(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample unit vectors and pair each with a copy rotated to the given ``cosine`` similarity.

    Each copy is rotated along a direction in which the sample varies.
    """
    anchors, sample_a, sample_b = vectors[
        rng.integers(len(vectors), size=(3, _NUM_CALIBRATION_PAIRS))
    ]
    if vectors.shape[1] == 1:
        return anchors, anchors
    directions = sample_a - sample_b + rng.normal(scale=1e-3, size=anchors.shape)
    directions -= anchors * (directions * anchors).sum(axis=1, keepdims=True)
    return anchors, cosine * anchors + np.sqrt(1 - cosine**2) * l2_normalize(directions)
