"""Deterministic, stateless pseudo-random numbers in NumPy, derived by hashing ids."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, FIRST_MIXER, SECOND_MIXER = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of uint64 values that decorrelates similar inputs."""
    mixed = values ^ (values >> 30)
    mixed *= FIRST_MIXER
    mixed ^= mixed >> 27
    mixed *= SECOND_MIXER
    mixed ^= mixed >> 31
    return mixed


def generate_seeds(num_seeds: int, stream: int = 0) -> np.ndarray:
    """Generate pseudo-random 64-bit seeds that are reproducible across runs and machines."""
    return mix64(
        (np.arange(1, num_seeds + 1, dtype=np.uint64) + np.uint64(stream << 32))
        * GOLDEN
    )


def hash_to_buckets(ids: np.ndarray, num_buckets: int) -> np.ndarray:
    """Hash 64-bit ids uniformly into `num_buckets` buckets."""
    return (mix64(ids.view(np.uint64)) % num_buckets).view(np.int64)


def hash_to_uniform(ids: np.ndarray, width: int) -> np.ndarray:
    """Hash each 64-bit id to a row of `width` values distributed uniformly between -1 and 1."""
    return (
        mix64(mix64(ids.view(np.uint64))[:, None] + generate_seeds(width)).view(
            np.int64
        )
        / 2.0**63
    )
