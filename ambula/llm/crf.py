"""A linear-chain conditional random field (CRF) with two tags, *inside* and *outside* (Lafferty et al., ICML 2001).

The score of a tag sequence is the sum of the feature weights of its inside tokens, plus ``coupling`` for each
inside-to-inside transition. With two tags, any other transition weights can be reparameterized into this form.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ambula.llm.arrays import slice_by_cost

_BLOCK_SIZE = 64
_TOKENS_PER_BATCH = 1 << 17
_SCORE_LIMIT = 30.0


@dataclass(frozen=True)
class TokenSequences:
    """Token sequences concatenated into flat arrays.

    Attributes:
        features: one row of feature IDs per token type.
        kinds: each token's type, as a row index into ``features``.
        continues: whether each token belongs to the same sequence as the previous token.
    """

    features: np.ndarray
    kinds: np.ndarray
    continues: np.ndarray


@dataclass(frozen=True)
class CrfTagger:
    """CRF model parameters and inference."""

    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, sequences: TokenSequences) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities that each token is inside, and that both it and the previous token are inside."""
        scores = (
            sum(self.weights[column] for column in sequences.features.T).astype(
                np.float64
            )
            + self.bias
        )
        odds_by_type = np.exp(np.clip(scores, -_SCORE_LIMIT, _SCORE_LIMIT))
        inside_probs, pair_probs = np.empty((2, len(sequences.kinds)))
        offsets = np.append(np.flatnonzero(~sequences.continues), len(sequences.kinds))
        for batch in slice_by_cost(np.diff(offsets), _TOKENS_PER_BATCH):
            token_slice = slice(offsets[batch.start], offsets[batch.stop])
            odds = odds_by_type[sequences.kinds[token_slice]]
            continues = sequences.continues[token_slice]
            transitions = np.where(continues, np.exp(self.coupling), 1.0)
            forward_odds = odds * _forward_messages(odds, transitions)
            posterior_odds = (
                forward_odds
                * _forward_messages(odds[::-1], np.roll(transitions, -1)[::-1])[::-1]
            )
            prev_odds = np.roll(forward_odds, 1) * transitions * continues
            inside_probs[token_slice] = posterior_odds / (1 + posterior_odds)
            pair_probs[token_slice] = (
                inside_probs[token_slice] * prev_odds / (1 + prev_odds)
            )
        return inside_probs, pair_probs


def _forward_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Run the forward pass, returning the factor by which preceding tokens scale each token's odds of being inside.

    The recursion is vectorized across blocks of tokens and runs twice. The first pass computes each block's transfer
    matrix, which gives the incoming odds of each block. The second computes the messages from those odds.
    """
    n_tokens = len(odds)
    odds, transitions = (
        np.pad(row, (0, -n_tokens % _BLOCK_SIZE)).reshape(-1, _BLOCK_SIZE).T.copy()
        for row in (odds, transitions)
    )
    inside, outside = np.zeros((2, 2, odds.shape[1]))
    inside[1] = outside[0] = 1
    for step_odds, step_transitions in zip(odds, transitions):
        inside, outside = (
            step_odds * (outside + step_transitions * inside),
            outside + inside,
        )
        scale = 1 / outside[0]
        inside *= scale
        outside *= scale

    incoming_odds = [0.0]
    for from_outside, from_inside, to_outside in zip(
        *inside.tolist(), outside[1].tolist()
    ):
        incoming_odds.append(
            (from_outside + from_inside * incoming_odds[-1])
            / (1 + to_outside * incoming_odds[-1])
        )

    messages = np.empty_like(odds)
    prev_odds = np.array(incoming_odds[:-1])
    for step in range(_BLOCK_SIZE):
        messages[step] = (1 + transitions[step] * prev_odds) / (1 + prev_odds)
        prev_odds = odds[step] * messages[step]
    return messages.T.ravel()[:n_tokens]


def fit_tagger(
    sequences: TokenSequences,
    tags: np.ndarray,
    n_features: int,
    l2_penalty: float = 0.5,
    n_iterations: int = 30,
) -> CrfTagger:
    """Fit a CRF by maximizing the likelihood of ``tags`` under a Gaussian prior with resilient propagation (Rprop)."""
    seen_types, type_ids = np.unique(sequences.kinds, return_inverse=True)
    active_features, feature_ids = np.unique(
        sequences.features[seen_types], return_inverse=True
    )
    features_per_token = sequences.features.shape[1]
    reindexed = TokenSequences(
        feature_ids.reshape(-1, features_per_token), type_ids, sequences.continues
    )
    n_inside_pairs = np.sum(tags & np.roll(tags, 1) & sequences.continues)

    prior = np.zeros(len(active_features) + 2)
    prior[-2] = np.log((tags.sum() + 0.01) / (len(tags) + 10))
    params = prior.copy()
    step_sizes = np.full(len(prior), 0.1)
    prev_signs = np.zeros(len(prior))
    for _ in range(n_iterations):
        inside_probs, pair_probs = CrfTagger(params[:-2], *params[-2:]).marginals(
            reindexed
        )
        residuals = np.bincount(type_ids, tags - inside_probs, len(seen_types))
        weight_grad = np.bincount(
            feature_ids.ravel(),
            np.repeat(residuals, features_per_token),
            len(active_features),
        )
        gradient = np.append(
            weight_grad, [residuals.sum(), n_inside_pairs - pair_probs.sum()]
        ) - l2_penalty * (params - prior)
        sign_agreement = np.sign(gradient) * prev_signs
        step_sizes = np.minimum(
            step_sizes * np.array([0.5, 1.0, 1.2])[sign_agreement.astype(np.intp) + 1],
            1.0,
        )
        prev_signs = np.sign(gradient) * (sign_agreement >= 0)
        params += step_sizes * prev_signs

    weights = np.zeros(n_features, np.float32)
    weights[active_features] = params[:-2]
    return CrfTagger(weights, *params[-2:].tolist())
