"""Streaming Viterbi segmentation of characters into vocabulary pieces, buffering only a short window of input.

Each character boundary stores a backpointer: the last piece on the best path to it. Future pieces can only start at
the last few boundaries, so once the paths to those converge, everything before the convergence point is final.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

# An out-of-vocabulary character scores this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
MAX_CACHE_SIZE = 2**19


class StreamingViterbi:
    """Segmenter for unigram models that maximises the total score of the pieces.

    An out-of-vocabulary character becomes its own piece. Ties are broken in favour of the longer last piece.
    """

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._beginnings = {
            piece[:length] for piece in scores for length in range(1, len(piece))
        }
        self._steps: dict[str, tuple[str, tuple[str, ...]]] = {}
        self.longest = max(map(len, scores), default=1)

    def split(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield pieces as they become final. The window exceeds the longest piece only until the paths converge."""
        backpointers = [""]
        path_scores = [0.0]
        prefix = ""
        window_limit = self.longest
        get_cached_step = self._steps.get
        best_edge = self._best_edge
        for character in characters:
            tail = prefix + character
            prefix, candidates = get_cached_step(tail) or self._step(tail)
            piece, score = best_edge(candidates, backpointers, path_scores)
            backpointers.append(piece)
            path_scores.append(score)
            if len(path_scores) > window_limit:
                convergence_point = _find_convergence_point(backpointers, len(prefix))
                yield from _backtrack(backpointers, convergence_point)
                del backpointers[:convergence_point], path_scores[:convergence_point]
                window_limit = max(self.longest, 2 * len(path_scores))
        yield from _backtrack(backpointers, len(backpointers) - 1)

    def _step(self, tail: str) -> tuple[str, tuple[str, ...]]:
        """Return the longest suffix of `tail` that is a proper prefix of a piece, and the candidate pieces.

        Candidates are the suffixes of `tail` that are pieces, ordered longest first.
        """
        if len(self._steps) >= MAX_CACHE_SIZE:
            self._steps.clear()
        suffixes = [tail[start:] for start in range(len(tail))]
        prefix = next((suffix for suffix in suffixes if suffix in self._beginnings), "")
        self._steps[tail] = prefix, tuple(
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        )
        return self._steps[tail]

    def _best_edge(
        self,
        candidates: Sequence[str],
        backpointers: list[str],
        path_scores: list[float],
    ) -> tuple[str, float]:
        best_piece, best_score = "", -math.inf
        for piece in candidates:
            score = path_scores[-len(piece)] + self._scores.get(
                piece, self._unknown_score
            )
            if score > best_score:
                best_piece, best_score = piece, score
        return best_piece, best_score


class MergeOrderViterbi(StreamingViterbi):
    """Segmenter for BPE models, whose scores are merge priorities and therefore cannot be summed.

    A piece sequence is a valid BPE encoding if and only if every adjacent pair is the BPE encoding of its own text
    (Berglund and van der Merwe, 2023). An edge's validity therefore depends only on the preceding piece, and exactly
    one path reaches each boundary.
    """

    def __init__(self, scores: Mapping[str, float]):
        super().__init__(scores)
        self._neighbors: dict[tuple[str, str], bool] = {}

    def _best_edge(
        self,
        candidates: Sequence[str],
        backpointers: list[str],
        path_scores: list[float],
    ) -> tuple[str, float]:
        for piece in candidates[:-1]:
            pair = backpointers[-len(piece)], piece
            is_valid = self._neighbors.get(pair)
            if is_valid or (is_valid is None and self._survives_merging(pair)):
                return piece, 0.0
        return candidates[-1], 0.0

    def _survives_merging(self, pair: tuple[str, str]) -> bool:
        if len(self._neighbors) >= MAX_CACHE_SIZE:
            self._neighbors.clear()
        symbols = list("".join(pair))
        while len(symbols) > 1:
            merge_scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_index = merge_scores.index(max(merge_scores))
            if merge_scores[best_index] == -math.inf:
                break
            symbols[best_index] += symbols.pop(best_index + 1)
        self._neighbors[pair] = symbols == [piece for piece in pair if piece]
        return self._neighbors[pair]


def _find_convergence_point(backpointers: list[str], prefix_length: int) -> int:
    """Return the latest boundary shared by the paths to all boundaries where a future piece could start."""
    end = len(backpointers) - 1
    frontier = set(range(end - prefix_length, end + 1))
    while len(frontier) > 1:
        latest = max(frontier)
        frontier.remove(latest)
        frontier.add(latest - len(backpointers[latest]))
    return frontier.pop()


def _backtrack(backpointers: list[str], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(backpointers[boundary])
        boundary -= len(pieces[-1])
    return pieces[::-1]
