"""Stateless random sampling. Each draw is determined by its own 64-bit key, regardless of a task's other draws."""

import numpy as np

from namelink.llm.arrays import mix_hash


def derive_keys(keys: np.ndarray, *labels: int | np.ndarray) -> np.ndarray:
    """Derive new keys that are independent of ``keys`` and of those derived with different ``labels``."""
    for label in labels:
        keys = mix_hash(mix_hash(keys + 1) + np.asarray(label).astype(np.uint64))
    return keys


def uniform(keys: np.ndarray) -> np.ndarray:
    """Draw uniform samples from the open interval (0, 1)."""
    return ((mix_hash(keys) >> 12) + 0.5) / 2.0**52


def gamma(shape: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Draw gamma samples with scale 1 by rejection sampling (Marsaglia and Tsang, 2000)."""
    adjusted_shape = shape + (shape < 1) - 1 / 3
    samples = np.empty(len(keys))
    pending = np.arange(len(keys))
    attempt_keys = derive_keys(keys, 0)
    while len(pending):
        normal = np.sqrt(-2 * np.log(uniform(attempt_keys))) * np.cos(
            2 * np.pi * uniform(attempt_keys + 1)
        )
        cube = np.maximum(1 + normal / np.sqrt(9 * adjusted_shape), 1e-100) ** 3
        samples[pending] = adjusted_shape * cube
        rejected = np.log(
            uniform(attempt_keys + 2)
        ) >= normal**2 / 2 + adjusted_shape * (1 - cube + np.log(cube))
        pending = pending[rejected]
        adjusted_shape = adjusted_shape[rejected]
        attempt_keys = derive_keys(attempt_keys[rejected], 3)
    small_shape_indices = np.flatnonzero(shape < 1)
    samples[small_shape_indices] *= uniform(keys[small_shape_indices]) ** (
        1 / shape[small_shape_indices]
    )
    return samples


def binomial(
    trials: np.ndarray, probability: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Draw binomial samples. Each draw creates its own generator, so this scales to thousands of draws but not millions."""
    return np.array(
        [
            np.random.default_rng(key).binomial(*params)
            for key, *params in zip(keys, trials, probability)
        ],
        np.int64,
    )
