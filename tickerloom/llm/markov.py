"""A discrete hidden Markov model with batched, scaled forward-backward passes (Rabiner, 1989).

Each time step is vectorised over all texts in a batch. Long texts are split into chunks that are
processed in the same batch. Per-chunk transfer matrices propagate the exact forward and backward
messages across chunk boundaries, so chunking does not change the results.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from tickerloom.llm import arrays

PIECE_SYMBOLS = 8192

# A float64 can hold the product of this many smoothed probabilities without underflow.
_RESCALE_INTERVAL = 8


class _PackedSequences:
    """Non-empty sequences packed in time-major order, longest first, for vectorised time steps."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = arrays.lengths_to_offsets(batch_sizes)
        positions = arrays.concat_ranges(np.zeros_like(lengths), lengths)
        self.steps = list(pairwise(step_offsets.tolist()))
        self.order = np.argsort(-lengths)
        self.lanes = np.argsort(self.order)
        self.places = step_offsets[positions] + self.lanes.repeat(lengths)
        self.symbols = np.empty(len(symbols), np.intp)
        self.symbols[self.places] = symbols
        self._bounds = step_offsets

    def predecessors(self) -> np.ndarray:
        """Return the packed index of the previous symbol for each symbol after the first step."""
        return arrays.concat_ranges(self._bounds[:-2], np.diff(self._bounds)[1:])


class _TextChunks:
    """Chunk boundaries, and whether each chunk ``follows`` or ``precedes`` another in its text."""

    def __init__(self, offsets: np.ndarray):
        chunk_counts = -(-np.diff(offsets) // PIECE_SYMBOLS)
        chunk_indices = arrays.concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        self.starts = offsets[:-1].repeat(chunk_counts) + PIECE_SYMBOLS * chunk_indices
        self.lengths = np.diff(self.starts, append=offsets[-1])
        self.follows = chunk_indices > 0
        self.precedes = np.append(self.follows[1:], False)


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM: ``initial[state]``, ``transitions[state, next]`` and ``emissions[symbol, state]``."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def guess(
        cls, unigram: np.ndarray, states: int, stickiness: float, seed: int
    ) -> Self:
        """Initialise a model by randomly perturbing the unigram distribution for each state."""
        noise = np.random.default_rng(seed).exponential(size=(len(unigram), states))
        emissions = unigram[:, None] * noise
        transitions = stickiness * np.eye(states) + (1 - stickiness) / states
        return cls(
            np.full(states, 1 / states), transitions, emissions / emissions.sum(axis=0)
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, unigram: np.ndarray) -> Self:
        """Re-estimate from summed ``expected_counts``, smoothing to avoid zero probabilities.

        Each state backs off to the unigram, weighted by its distinct symbol count (Witten-Bell).
        """
        emissions = counts[: len(unigram)]
        transitions = counts[len(unigram) :] + 1
        emissions = emissions + np.outer(
            unigram, 1 + np.minimum(emissions, 1).sum(axis=0)
        )
        transitions /= transitions.sum(axis=1, keepdims=True)
        return cls(transitions[-1], transitions[:-1], emissions / emissions.sum(axis=0))

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalised over all state paths."""
        chunks = _TextChunks(offsets)
        packed = _PackedSequences(symbols, chunks.lengths)
        priors, _ = self._bridge(symbols, chunks)
        scales = self._forward(
            self.emissions.take(packed.symbols, axis=0), priors, packed
        )
        return arrays.row_sums(np.log10(scales[packed.places, 0]), offsets)

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return stacked Baum-Welch emission, transition and initial counts, a column per state."""
        chunks = _TextChunks(offsets)
        packed = _PackedSequences(symbols, chunks.lengths)
        priors, betas = self._bridge(symbols, chunks)
        evidence = self.emissions.astype(np.float32).take(packed.symbols, axis=0)
        alphas = evidence.copy()
        evidence /= self._forward(alphas, priors, packed)

        # Backward pass: multiply each row by the scaled likelihood of all subsequent symbols.
        transitions = self.transitions.astype(np.float32)
        transitions_t = transitions.T.copy()
        boundaries = packed.places[chunks.starts[chunks.follows] - 1]
        betas = betas[chunks.precedes]
        betas /= np.sum(alphas[boundaries] @ transitions * betas, axis=1, keepdims=True)
        evidence[boundaries] *= betas @ transitions_t
        for (start, end), (prev_start, _) in pairwise(reversed(packed.steps)):
            prev_evidence = evidence[prev_start : prev_start + end - start]
            prev_evidence *= evidence[start:end].dot(transitions_t)

        first_step, later_steps = np.split(evidence, [len(priors)])
        pair_weights = alphas[boundaries].T @ betas
        alphas = alphas.take(packed.predecessors(), axis=0)
        pair_weights += alphas.T @ later_steps
        first_step *= priors[packed.order]
        later_steps *= alphas @ transitions

        vocab_size = len(self.emissions)
        emissions = [
            np.bincount(packed.symbols, posterior, vocab_size)
            for posterior in evidence.T
        ]
        initial = first_step[packed.lanes[~chunks.follows]].sum(
            axis=0, dtype=np.float64
        )
        return np.vstack(
            (np.column_stack(emissions), pair_weights * self.transitions, initial)
        )

    def _forward(
        self, alphas: np.ndarray, priors: np.ndarray, packed: _PackedSequences
    ) -> np.ndarray:
        """Convert emission rows to forward probabilities in place and return the scale factors."""
        transitions = self.transitions.astype(alphas.dtype)
        ones = np.ones((len(transitions), 1), alphas.dtype)
        scales = np.empty((len(alphas), 1), alphas.dtype)
        predicted = priors[packed.order]
        for start, end in packed.steps:
            current = alphas[start:end]
            current *= predicted[: end - start]
            current /= current.dot(ones, scales[start:end])
            predicted = current.dot(transitions)
        return scales

    def _bridge(
        self, symbols: np.ndarray, chunks: _TextChunks
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's state prior and the remaining text's likelihood per next state."""
        linked = np.flatnonzero(chunks.follows | chunks.precedes)
        states = len(self.initial)
        lengths = chunks.lengths[linked]
        packed = _PackedSequences(
            symbols[arrays.concat_ranges(chunks.starts[linked], lengths)], lengths
        )
        emissions = self.emissions[packed.symbols, None]
        products = np.tile(np.eye(states), (len(linked), 1, 1))
        for step, (start, end) in enumerate(packed.steps):
            current = products[: end - start]
            if step % _RESCALE_INTERVAL == 0:
                current /= current.sum(axis=(1, 2), keepdims=True)
            weighted = (current * emissions[start:end]).reshape(-1, states)
            weighted.dot(self.transitions, current.reshape(-1, states))
        transfer_matrices = dict(zip(linked, products[packed.lanes]))

        priors = np.tile(self.initial, (len(chunks.starts), 1))
        betas = np.ones_like(priors)
        continuation_indices = np.flatnonzero(chunks.follows)
        for forward_idx, backward_idx in zip(
            continuation_indices, continuation_indices[::-1]
        ):
            prior = priors[forward_idx - 1] @ transfer_matrices[forward_idx - 1]
            beta = transfer_matrices[backward_idx] @ betas[backward_idx]
            priors[forward_idx], betas[backward_idx - 1] = (
                prior / prior.sum(),
                beta / beta.sum(),
            )
        return priors, betas
