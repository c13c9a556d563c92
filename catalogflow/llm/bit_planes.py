"""Exact integer cross-products using bit planes and population counts."""

import numpy as np


def sum_cross_products(matrix: np.ndarray) -> np.ndarray:
    """Return the sums of x[i] * x[j] as Python integers, for rows of d integers with magnitude below 2**62.

    Each row is augmented with a leading 1, so the result is a (d + 1) x (d + 1) Gram matrix whose first row holds the
    row count followed by the sum of each dimension.

    Each dimension is shifted to a minimum of 0, so only the bits needed for its range remain. A bit plane stores one
    bit of one dimension, packed 64 rows per word. Each row with both bit a of x[i] and bit b of x[j] set contributes
    2**(a + b), and the popcount of the AND of the two planes gives the number of such rows.
    """
    min_values = matrix.min(axis=0)
    shifted = np.vstack((np.ones(len(matrix), np.int64), (matrix - min_values).T))
    planes = _to_bit_planes(shifted)
    n_dimensions, n_bits, _ = planes.shape
    weights = np.array([1 << power for power in range(2 * n_bits - 1)], object)
    products = np.empty((n_dimensions, n_dimensions), object)
    for dimension in range(n_dimensions):
        counts = np.zeros((n_dimensions - dimension, len(weights)), np.int64)
        for bit, plane in enumerate(planes[dimension]):
            counts[:, bit : bit + n_bits] += np.bitwise_count(
                plane & planes[dimension:]
            ).sum(axis=2, dtype=np.int64)
        products[dimension, dimension:] = products[dimension:, dimension] = (
            counts.astype(object) @ weights
        )

    # Undo the shift by adding a multiple of the constant term to each dimension, first by row and then by column.
    shift = np.array([0, *min_values.tolist()], object)
    products = products + np.outer(shift, products[0])
    return products + np.outer(products[:, 0], shift)


def _to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Pack each dimension's non-negative values into uint64 bit planes, indexed by (dimension, bit, word)."""
    padded = np.pad(values, ((0, 0), (0, -values.shape[1] % 64)))
    bits = range(int(values.max()).bit_length())
    packed = np.stack(
        [np.packbits((padded >> bit & 1).astype(bool), axis=1) for bit in bits], axis=1
    )
    return np.ascontiguousarray(packed).view(np.uint64)
