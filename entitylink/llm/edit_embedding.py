"""Fingerprints whose Hamming distance approximates edit distance (Chakraborty, Goldenberg and Koucky 2016).

The CGK embedding runs a random walk over a text and emits the current character at each step. A random bit, determined
only by the step and that character, decides whether the walk advances. All texts use the same random bits, so two walks
misaligned by an edit resynchronise, and their outputs differ only for a limited span after each edit. A fingerprint
samples the outputs of several walks, and its bands are used as LSH keys (Zhang and Zhang 2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from entitylink.llm.batches import (
    matrix_to_binary_array,
    sizes_to_offsets,
    map_texts,
    mix_bits,
)

# The random bits repeat after this many steps, and are shared by characters whose code points are equal modulo 256.
PERIOD = 1024
NUM_CHARACTER_CLASSES = 256
_CHARACTERS_PER_BLOCK = 1 << 14
_MAX_JUMPS = 64
_WALK_LENGTH_SENTINEL = 2.0**40


@dataclass(frozen=True)
class EditEmbedding:
    """CGK embedding in which each walk contributes `bands_per_walk` bands of `band_width` one-byte samples."""

    walks: int = 4
    bands_per_walk: int = 4
    band_width: int = 12
    seed: int = 0

    @property
    def bands(self) -> int:
        """The number of bands in a fingerprint."""
        return self.walks * self.bands_per_walk

    def fingerprint(self, text: Column | str) -> Column:
        """Return a deterministic binary fingerprint sampled uniformly over the text. Null is treated as empty."""
        return map_texts(self._fingerprints, text, BinaryType())

    def likeness(self, first: Column, second: Column) -> Column:
        """Return the fraction of matching samples: 1 for identical texts, usually below 0.2 for unrelated ones."""
        num_samples = self.bands * self.band_width
        return _count_equal_segments(first, second, num_samples, 1) / num_samples

    def shared_bands(self, first: Column, second: Column) -> Column:
        """Count the matching bands of two fingerprints. A single match makes their texts a candidate pair."""
        return _count_equal_segments(first, second, self.bands, self.band_width)

    def band_values(self, fingerprint: Column) -> Column:
        """Split a fingerprint into an array of bands."""
        return F.array(
            *[
                fingerprint.substr(band * self.band_width + 1, self.band_width)
                for band in range(self.bands)
            ]
        )

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        rng = np.random.default_rng(self.seed)
        strings = texts.to_pylist()
        offsets = sizes_to_offsets(list(map(len, strings)))
        # Append a padding character for reads past the end of a text.
        code_points = np.frombuffer(
            "".join([*strings, "\0"]).encode("utf-32-le"), "<u4"
        )
        random_bits = rng.integers(
            2, size=(self.walks, PERIOD, NUM_CHARACTER_CLASSES), dtype=bool
        )
        samples = []
        for step_counts in _run_random_walks(
            code_points.astype(np.uint8), offsets, random_bits
        ).T:
            step_offsets = sizes_to_offsets(step_counts)
            lengths = np.diff(step_offsets[offsets])
            steps = _sample_steps(
                np.maximum(lengths, 1), self.bands_per_walk * self.band_width, rng
            )
            positions = (
                np.searchsorted(
                    step_offsets, step_offsets[offsets[:-1], None] + steps, "right"
                )
                - 1
            )
            emitted = np.where(lengths[:, None] > 0, code_points[positions] + 1, 0)
            salts = rng.integers(1 << 63, size=steps.shape[1], dtype=np.uint64)
            samples.append(
                mix_bits(mix_bits((steps << 21 | emitted).astype(np.uint64) + salts))
                >> np.uint64(56)
            )
        return matrix_to_binary_array(np.hstack(samples).astype(np.uint8))


def _count_equal_segments(
    first: Column, second: Column, num_segments: int, width: int
) -> Column:
    starts = F.sequence(F.lit(1), F.lit(num_segments * width), F.lit(width))
    return F.size(
        F.filter(
            starts,
            lambda pos: F.substring(first, pos, width)
            == F.substring(second, pos, width),
        )
    )


def _run_random_walks(
    char_classes: np.ndarray, offsets: np.ndarray, random_bits: np.ndarray
) -> np.ndarray:
    """Return the number of steps each walk spends on each character, vectorised over all texts and walks."""
    num_walks = len(random_bits)
    pad_index = len(char_classes) - 1
    transitions = _build_transition_table(random_bits)
    step_counts = np.empty(len(char_classes), dtype=f"V{num_walks}")
    positions, ends = offsets[:-1], offsets[1:]
    states = np.tile(
        np.arange(num_walks, dtype=np.int32) * PERIOD * NUM_CHARACTER_CLASSES,
        len(positions),
    )
    while (is_active := positions < ends).any():
        positions = positions[is_active]
        ends = ends[is_active]
        states = states[np.repeat(is_active, num_walks)]
        block_length = min(
            _CHARACTERS_PER_BLOCK // len(positions) + 1, (ends - positions).max()
        )
        block = positions + np.arange(block_length)[:, None]
        block[block >= ends] = pad_index
        entries = np.repeat(char_classes[block].astype(np.int32), num_walks, axis=1)
        for row in entries:
            transitions.take(states + row, out=row, mode="clip")
            states = row & -NUM_CHARACTER_CLASSES
        step_counts[block] = entries.astype(np.uint8).view(step_counts.dtype)
        positions = positions + block_length
    return step_counts[:pad_index].view(np.uint8).reshape(-1, num_walks)


def _build_transition_table(random_bits: np.ndarray) -> np.ndarray:
    """Build a flat transition table indexed by walk, step and character class.

    Each entry holds the offset of the next state, with the number of steps spent on the character in the low byte.
    """
    step = np.arange(PERIOD, dtype=np.int16)[:, None]
    advance_step = np.minimum.accumulate(
        np.where(random_bits, step, PERIOD - 1)[:, ::-1], axis=1
    )[:, ::-1]
    next_states = (
        np.arange(len(random_bits))[:, None, None] * PERIOD
        + (advance_step + 1) % PERIOD
    )
    return (
        (next_states * NUM_CHARACTER_CLASSES + advance_step - step + 1)
        .astype(np.int32)
        .ravel()
    )


def _sample_steps(
    lengths: np.ndarray, num_samples: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample steps uniformly from [0, length) for each walk using jump consistent hashing (Lamping and Veach 2014).

    Walks of lengths a <= b sample the same step with probability a / b, so they need no fixed common length.
    """
    jumps = np.zeros((_MAX_JUMPS, num_samples))
    for jump in range(1, _MAX_JUMPS):
        jumps[jump] = np.minimum(
            (jumps[jump - 1] + 1) // (1 - rng.random(num_samples)),
            _WALK_LENGTH_SENTINEL,
        )
    return np.column_stack(
        [
            steps[np.searchsorted(steps, lengths) - 1]
            for steps in jumps.T.astype(np.int64)
        ]
    )
