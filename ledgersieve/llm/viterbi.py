"""Streaming Viterbi segmentation, vectorized across multiple streams.

Only paths ending within one piece length of the latest character can still be extended. Once their
backpointers converge on a single boundary, later input cannot change the pieces before it, so those
pieces are committed and that part of the lattice is discarded.
"""

import numpy as np

from ledgersieve.llm.pieces import START, PieceVocabulary

# Target stream length in characters. Texts are split only at boundaries that no piece can span.
_STREAM_LENGTH = 128
# Number of characters each stream consumes between convergence checks.
_FEED = 48
# Long unsplittable runs leave few active streams, where scalar loops outperform vectorization.
_FEW_STREAMS, _FEED_OF_FEW = 8, 4096


def segment(pieces: PieceVocabulary, symbols: np.ndarray) -> np.ndarray:
    """Return the best path's piece ending at each position, or START where none ends.

    ``symbols`` contains any number of concatenated texts, each prefixed with one START.
    """
    segmentation = np.full(len(symbols), START, np.int32)
    window = LatticeWindow(pieces, symbols, *_split_into_streams(pieces, symbols))
    while len(window.starts):
        # The window grows when paths do not converge; check less often to keep the runtime linear.
        min_feed_size = _FEED if len(window.starts) > _FEW_STREAMS else _FEED_OF_FEW
        window.feed(max(min_feed_size, len(window.back)))
        window.commit(segmentation)
    return segmentation


class LatticeWindow:
    """The uncommitted suffix of each stream's lattice. Streams are sorted longest first.

    Row ``r`` corresponds to the boundary after ``base + r`` characters. ``back`` stores the last
    piece of the best path to that boundary (the backpointer), and ``best`` stores the path's score.
    """

    def __init__(
        self,
        pieces: PieceVocabulary,
        symbols: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ):
        self.pieces = pieces
        self.symbols = symbols
        self.starts = starts
        self.sizes = sizes
        self.base = 0
        self.committed = np.zeros(len(starts), np.int64)
        self.back = np.full((1, len(starts)), START)
        self.best = np.zeros((1, len(starts)))

    @property
    def fed(self) -> int:
        return self.base + len(self.back) - 1

    def feed(self, num_chars: int) -> None:
        """Advance every stream by up to ``num_chars`` characters."""
        ends = np.arange(self.fed + 1, min(self.fed + num_chars, self.sizes[0]) + 1)[
            :, None
        ]
        self.back = np.vstack(
            [self.back, np.full((len(ends), len(self.starts)), START)]
        )
        self.best = np.vstack(
            [self.best, np.full((len(ends), len(self.starts)), -np.inf)]
        )
        is_active = ends <= self.sizes
        longest_matches = self.pieces.longest(
            self.symbols, (self.starts + ends - 1)[is_active]
        )
        if len(self.starts) <= _FEW_STREAMS:
            streams = np.nonzero(is_active)[1]
            for stream in range(len(self.starts)):
                self._relax_one(
                    stream, ends[0, 0] - self.base, longest_matches[streams == stream]
                )
            return
        matches_by_end = np.split(
            longest_matches, np.cumsum(is_active.sum(axis=1))[:-1]
        )
        for end, candidates in zip(ends[:, 0], matches_by_end):
            self._relax(end - self.base, candidates)

    def commit(self, segmentation: np.ndarray) -> None:
        """Write finalized pieces to ``segmentation``, then drop finished streams and old rows."""
        num_streams = len(self.starts)
        num_active = np.count_nonzero(self.sizes > self.fed)
        commit_points = np.concatenate(
            [self._meeting_points(num_active), self.sizes[num_active:]]
        )
        stream = np.flatnonzero(commit_points > self.committed)
        end = commit_points[stream]
        while len(stream):
            piece = self.back.take((end - self.base) * num_streams + stream)
            segmentation[self.starts[stream] + end - 1] = piece
            end -= self.pieces.lengths[piece]
            remaining = np.flatnonzero(end > self.committed[stream])
            stream, end = stream[remaining], end[remaining]

        self.starts, self.sizes = self.starts[:num_active], self.sizes[:num_active]
        self.committed = commit_points[:num_active]
        rows_to_drop = int(self.committed.min(initial=self.fed)) - self.base
        self.base += rows_to_drop
        self.back, self.best = (
            self.back[rows_to_drop:, :num_active],
            self.best[rows_to_drop:, :num_active],
        )

    def _relax(self, row: int, piece: np.ndarray) -> None:
        """Score every piece ending at this boundary, longest first so ties favor longer pieces."""
        num_streams = len(self.starts)
        backpointers = self.back[row]
        best_scores = self.best[row]
        stream = np.arange(len(piece))
        while len(stream):
            prev_idx = (row - self.pieces.lengths[piece]) * num_streams + stream
            score = self.best.take(prev_idx) + self.pieces.step_scores(
                self.back.take(prev_idx), piece
            )
            improved_idx = np.flatnonzero(score > best_scores[stream])
            improved_streams = stream[improved_idx]
            backpointers[improved_streams], best_scores[improved_streams] = (
                piece[improved_idx],
                score[improved_idx],
            )
            piece = self.pieces.shorter[piece]
            if self.pieces.is_bpe:
                # BPE allows only one valid piece per boundary.
                piece[improved_idx] = START
            remaining = np.flatnonzero(piece != START)
            stream = stream[remaining]
            piece = piece[remaining]

    def _relax_one(
        self, stream: int, first_row: int, longest_matches: np.ndarray
    ) -> None:
        """Run a scalar version of ``_relax`` over consecutive boundaries of a single stream."""
        backpointers, best_scores = (
            rows[:first_row, stream].tolist() for rows in (self.back, self.best)
        )
        for longest_match in longest_matches.tolist():
            best_piece, best_score = START, -np.inf
            for piece, length in self.pieces.endings(longest_match):
                score = best_scores[-length] + self.pieces.step_score(
                    backpointers[-length], piece
                )
                if score > best_score:
                    best_piece, best_score = piece, score
            backpointers.append(best_piece)
            best_scores.append(best_score)
        (
            self.back[: len(backpointers), stream],
            self.best[: len(best_scores), stream],
        ) = (backpointers, best_scores)

    def _meeting_points(self, num_active: int) -> np.ndarray:
        """Return the last boundary shared by all surviving paths in each active stream."""
        frontier_start = max(len(self.back) - self.pieces.reach, 0)
        is_reachable = np.zeros((len(self.back), num_active), bool)
        is_reachable[frontier_start:] = True
        min_row = np.full(num_active, frontier_start)
        row = len(self.back) - 1
        while row > min_row.min(initial=row):
            stream = np.flatnonzero(is_reachable[row] & (min_row < row))
            prev_row = row - self.pieces.lengths[self.back[row, stream]]
            is_reachable[prev_row, stream] = True
            min_row[stream] = np.minimum(min_row[stream], prev_row)
            row -= 1
        return self.base + min_row


def _split_into_streams(
    pieces: PieceVocabulary, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and size of each stream, sorted longest first."""
    split_points = [np.flatnonzero(symbols == START)]
    candidates = np.arange(_STREAM_LENGTH, len(symbols) - _FEED, _STREAM_LENGTH)
    for _ in range(_FEED):
        can_split = pieces.separable(symbols[candidates - 1], symbols[candidates])
        split_points.append(candidates[can_split])
        candidates = candidates[~can_split] + 1
    bounds = np.unique(np.concatenate([*split_points, [len(symbols)]]))
    starts = bounds[:-1] + (symbols[bounds[:-1]] == START)
    sizes = bounds[1:] - starts
    order = np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]
    return starts[order], sizes[order]
