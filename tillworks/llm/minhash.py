"""MinHash signatures and LSH banding, implemented with built-in column expressions."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.llm.text import index_range, let


class Banding(NamedTuple):
    """LSH parameters that split a signature into ``n_bands`` bands of ``n_rows`` values each."""

    n_bands: int
    n_rows: int

    def miss_probability(self, jaccard: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in no band."""
        return (1 - jaccard**self.n_rows) ** self.n_bands


def min_required_bands(collision_prob: float, max_miss_prob: float) -> int:
    """Return the fewest bands needed to meet ``max_miss_prob`` at this per-band collision rate."""
    return (
        1
        if collision_prob >= 1
        else math.ceil(math.log(max_miss_prob) / math.log1p(-collision_prob))
    )


def choose_banding(jaccard: float, max_miss_prob: float, max_hashes: int) -> Banding:
    """Choose the most selective banding that meets ``max_miss_prob`` at this Jaccard similarity.

    Longer bands are preferred as long as they fit within ``max_hashes``. The miss probability
    guarantee takes precedence over that limit.
    """
    best = Banding(min_required_bands(jaccard, max_miss_prob), 1)
    for n_rows in range(2, 5):
        candidate = Banding(min_required_bands(jaccard**n_rows, max_miss_prob), n_rows)
        if candidate.n_bands * n_rows <= max_hashes:
            best = candidate
    return best


def band_keys(
    elements: Column, n_bands: Column, n_rows: Column, family: Column
) -> Column:
    """Return one key per band of a set's MinHash signature.

    Each ``family`` uses its own hash functions, so keys from different families do not match.
    """

    def hash_bands(hashes: Column) -> Column:
        def hash_band(band: Column) -> Column:
            min_hashes = F.transform(
                index_range(n_rows),
                lambda row: F.array_min(
                    F.transform(hashes, lambda h: F.xxhash64(band, row, h))
                ),
            )
            return F.xxhash64(min_hashes)

        return F.transform(index_range(n_bands), hash_band)

    return let(
        F.transform(elements, lambda element: F.xxhash64(family, element)), hash_bands
    )
