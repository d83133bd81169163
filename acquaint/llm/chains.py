"""Batched Viterbi and forward-backward algorithms for linear chains of tokens.

``scores`` has one row per token and one column per state. Chain ``c`` spans the rows
``offsets[c]:offsets[c + 1]``, and ``transitions[a, b]`` is the transition score from state a to b.
Steps are vectorised across chains, so each takes a few array operations regardless of batch size.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np

# Decode blocks of this many tokens in parallel, so long chains take as few steps as short ones.
BLOCK_TOKENS = 250

StepFunction = Callable[[np.ndarray], np.ndarray]
Piece = TypeVar("Piece")
Tokens = TypeVar("Tokens")


def viterbi(
    scores: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
    step_fn: StepFunction | None = None,
) -> np.ndarray:
    """Return each token's state on the best path through its chain; ties go to the lower state.

    ``step_fn`` maps the path scores at one token to the best incoming score of each state at the
    next. Provide it when the transition structure allows a subquadratic step.
    """
    path_scores = _compute_path_scores(
        scores, offsets, step_fn or _make_dense_step(transitions)
    )
    return _backtrack(path_scores, offsets, transitions)


def viterbi_chunked(
    chunks: Sequence[Piece],
    score_fn: Callable[[Piece], tuple[np.ndarray, Tokens]],
    transitions: np.ndarray,
    step_fn: StepFunction | None = None,
) -> Iterator[tuple[Piece, Tokens, np.ndarray]]:
    """Decode a single chain one chunk at a time to bound memory, yielding the last chunk first.

    ``score_fn`` returns a chunk's scores and any token data to yield with its states. The forward
    pass checkpoints only each chunk's incoming path scores, and the backward pass rescores it.
    """
    step_fn = step_fn or _make_dense_step(transitions)

    def compute_chunk_path_scores(
        scores: np.ndarray, incoming_scores: np.ndarray
    ) -> np.ndarray:
        seeded_scores = scores.astype(np.float64)
        seeded_scores[0] += incoming_scores
        return _compute_path_scores(seeded_scores, np.array([0, len(scores)]), step_fn)

    checkpoints, incoming_scores = [], np.zeros(len(transitions))
    for chunk in chunks:
        scores, _ = score_fn(chunk)
        if len(scores):
            checkpoints.append((chunk, incoming_scores))
            [incoming_scores] = step_fn(
                compute_chunk_path_scores(scores, incoming_scores)[:, -1:].T
            )

    outgoing_scores = np.zeros(len(transitions))
    for chunk, incoming_scores in reversed(checkpoints):
        scores, tokens = score_fn(chunk)
        path_scores = compute_chunk_path_scores(scores, incoming_scores)
        path_scores[:, -1] += outgoing_scores
        states = _backtrack(path_scores, np.array([0, len(scores)]), transitions)
        outgoing_scores = transitions[:, states[0]]
        yield chunk, tokens, states


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed log partition function, state marginals and expected transition counts."""
    chain_starts, active_counts = _schedule_chains(offsets)
    tokens_by_step = [
        chain_starts[:n_active] + step for step, n_active in enumerate(active_counts)
    ]
    max_scores = scores.max(axis=1, keepdims=True)
    potentials = np.exp(scores - max_scores)
    exp_transitions = np.exp(transitions)

    forward = potentials.copy()
    scales = np.ones_like(max_scores)
    for step, tokens in enumerate(tokens_by_step):
        unscaled = forward[tokens] * (
            forward[tokens - 1] @ exp_transitions if step else 1
        )
        scales[tokens] = unscaled.sum(axis=1, keepdims=True)
        forward[tokens] = unscaled / scales[tokens]

    backward = np.ones_like(forward)
    expected_counts = np.zeros_like(exp_transitions)
    for tokens in reversed(tokens_by_step[1:]):
        weighted_backward = potentials[tokens] * backward[tokens] / scales[tokens]
        backward[tokens - 1] = weighted_backward @ exp_transitions.T
        expected_counts += exp_transitions * (forward[tokens - 1].T @ weighted_backward)
    return (
        float((np.log(scales) + max_scores).sum()),
        forward * backward,
        expected_counts,
    )


def _make_dense_step(transitions: np.ndarray) -> StepFunction:
    return (
        lambda path_scores: (path_scores.T[:, None] + transitions[:, :, None])
        .max(axis=0)
        .T
    )


def _compute_path_scores(
    scores: np.ndarray, offsets: np.ndarray, step_fn: StepFunction
) -> np.ndarray:
    """Return the best path score per ``[state, token]``, relative to that token's maximum."""

    def add_and_normalize(
        incoming_scores: np.ndarray | float, tokens: np.ndarray
    ) -> np.ndarray:
        totals = np.add(
            incoming_scores, scores.take(tokens, axis=0).T, dtype=np.float64, order="C"
        )
        return totals - totals.max(axis=0)

    is_first, is_last = _get_boundary_masks(offsets)
    block_starts = _get_block_starts(is_first)
    path_scores = np.full(scores.shape[::-1], np.nan)
    path_scores[:, block_starts] = add_and_normalize(0.0, block_starts)
    _propagate_blockwise(
        path_scores,
        block_starts,
        is_last,
        1,
        lambda prev, tokens: add_and_normalize(step_fn(prev.T).T, tokens),
    )
    return path_scores


def _backtrack(
    path_scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    def get_previous_states(next_states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        totals = path_scores.take(tokens, axis=1) + transitions.take(
            next_states[0], axis=1
        )
        return totals.argmax(axis=0, keepdims=True)

    is_first, is_last = _get_boundary_masks(offsets)
    block_starts = _get_block_starts(is_last)
    states = np.full((1, path_scores.shape[1]), -1)
    states[:, block_starts] = path_scores[:, block_starts].argmax(axis=0)
    _propagate_blockwise(states, block_starts, is_first, -1, get_previous_states)
    return states[0]


def _propagate_blockwise(
    values: np.ndarray,
    cursors: np.ndarray,
    is_end: np.ndarray,
    stride: int,
    recurrence_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> None:
    """Fill ``values[:, token]`` in place from the adjacent token, advancing all cursors in parallel.

    A cursor that starts mid-chain uses a speculative initial value. The cursor behind it overwrites
    its output until the two agree, after which all later values agree too. The result is exact and
    converges once paths no longer depend on their start (Maleki, Musuvathi and Mytkowicz, 2014).
    """
    while len(cursors := cursors[~is_end.take(cursors)]):
        prev_values = values.take(cursors, axis=1)
        cursors = cursors + stride
        new_values = recurrence_fn(prev_values, cursors)
        has_changed = (new_values != values.take(cursors, axis=1)).any(axis=0)
        values[:, cursors] = new_values
        cursors = cursors[has_changed]


def _get_boundary_masks(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks for the first and the last token of each chain."""
    is_boundary = np.zeros(offsets[-1] + 1, bool)
    is_boundary[offsets] = True
    return is_boundary[:-1], is_boundary[1:]


def _get_block_starts(is_start: np.ndarray) -> np.ndarray:
    return np.union1d(
        np.flatnonzero(is_start), np.arange(0, len(is_start), BLOCK_TOKENS)
    )


def _schedule_chains(offsets: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return the start offsets of non-empty chains, longest first, and the active count per step."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return offsets[order], active_counts.tolist()
