"""A linear-chain conditional random field over tokens with three tags: outside, begin, inside.

A token is described by a fixed number of feature numbers. Its score for a tag is the sum of those features' weights;
neighbouring tags add a transition score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = 0, 1, 2


@dataclass(frozen=True)
class ChainField:
    weights: np.ndarray  # (features, 3)
    moves: np.ndarray    # (3, 3): from tag, to tag

    def tag(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The best tags of whole token rows, where row ``i`` holds tokens ``first[i]:first[i + 1]``.

        A token whose outside score leads by more than any two transitions can differ is outside on the best path.
        So Viterbi only runs on the stretches between such tokens, all stretches at once, which gives the same tags.
        """
        scores = self.weights[features[:, 0]]
        for f in range(1, features.shape[1]):
            scores += self.weights[features[:, f]]
        open_ = scores[:, 0] - scores[:, 1:].max(axis=1) <= 2 * (self.moves.max() - self.moves.min())
        tags = np.zeros(len(scores), np.int8)
        starts_row = np.zeros(len(scores) + 1, bool)
        starts_row[first] = True
        begins = open_.copy()
        begins[1:] &= ~open_[:-1] | starts_row[1:-1]
        begin = np.flatnonzero(begins)
        stretch = np.cumsum(begins) - 1
        length = np.bincount(stretch[open_], minlength=len(begin))
        order = np.argsort(-length, kind="stable")
        begin, length = begin[order], length[order]
        back = np.zeros((len(scores), 3), np.int8)
        best = scores[begin] + self.moves[OUTSIDE]  # a row starts as if after an outside token
        final = np.zeros(len(begin), np.int8)
        last_move = self.moves[:, OUTSIDE]
        for t in range(1, int(length[0]) + 1 if len(length) else 0):
            going = int(np.searchsorted(-length, -t, side="left"))  # stretches longer than t
            final[going:len(best)] = (best[going:] + last_move).argmax(axis=1)
            if not going:
                break
            options = best[:going, :, None] + self.moves[None]
            back[begin[:going] + t] = options.argmax(axis=1)
            best = options.max(axis=1) + scores[begin[:going] + t]
        for t in range(int(length[0]) - 1 if len(length) else -1, -1, -1):
            going = int(np.searchsorted(-length, -t, side="left"))
            at = begin[:going] + t
            tags[at] = final[:going]
            final[:going] = back[at, final[:going]]
        return tags


def fit_chain(features: np.ndarray, tags: np.ndarray, n_features: int, steps: int = 80, rate: float = 0.3,
              ridge: float = 1e-4) -> ChainField:
    """Fit by gradient steps on the likelihood of ``tags`` (windows, tokens) given ``features`` (windows, tokens, kinds).

    With no windows, everything is outside.
    """
    weights, moves = np.zeros((n_features, 3)), np.zeros((3, 3))
    weights[:, OUTSIDE] = 0.1
    n, size = tags.shape
    gathered = [np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)]
    onehot = np.eye(3)[tags]
    for _ in range(steps if n else 0):
        scores = weights[features].sum(axis=2)
        ahead, behind = np.empty((n, size, 3)), np.zeros((n, size, 3))
        ahead[:, 0] = scores[:, 0] + moves[OUTSIDE]
        for t in range(1, size):
            ahead[:, t] = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1) + scores[:, t]
        for t in range(size - 2, -1, -1):
            behind[:, t] = np.logaddexp.reduce(moves[None] + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
        whole = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
        miss = onehot - np.exp(ahead + behind - whole)
        slope = np.stack([np.bincount(features.reshape(-1), np.repeat(miss[:, :, k].reshape(-1), features.shape[2]), n_features)
                          for k in range(3)], axis=1) / n - ridge * weights
        pair = np.exp(ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None, :] - whole[..., None])
        turn = (np.einsum("nti,ntj->ij", onehot[:, :-1], onehot[:, 1:]) - pair.sum(axis=(0, 1))) / n - 1e-2 * moves
        for value, g, seen in ((weights, slope, gathered[0]), (moves, turn, gathered[1])):
            seen += g * g
            value += rate * g / np.sqrt(seen)
    return ChainField(weights, moves)
