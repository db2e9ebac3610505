"""Compile a SentencePiece model into weighted finite-state transducers.

Encoding composes a text with the normaliser and the lexicon to build a lattice
with one arc per piece occurrence, then finds the shortest path in the tropical
semiring (min, +). Out-of-vocabulary characters fall back to byte arcs.

In a unigram model, an arc's weight is its piece's negated score. BPE scores are
merge ranks, so summing them is meaningless. However, a piece sequence is the BPE
output if and only if no adjacent pair would merge across its boundary when encoded
in isolation. The BPE lattice is therefore also composed with an acceptor of such pairs,
which gives all others infinite weight. Both model types yield the same ids as SentencePiece.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceNormalizer
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from earlyrisk.errors import InputError
from earlyrisk.llm.ragged import RaggedArray, ragged_ranges

# The character that represents a space in SentencePiece pieces.
SPACE_MARKER = "▁"

# With fewer remaining segments than this, the overhead of vectorisation outweighs its benefit.
_MIN_VECTORISED_SEGMENTS = 16

_Piece = ModelProto.SentencePiece


class ByteTrie:
    """A byte-level trie (deterministic automaton) that maps each of its words to a label."""

    def __init__(self, labelled_words: Iterable[tuple[int, bytes]]):
        arcs: dict[int, int] = {}
        final_labels: dict[int, int] = {}
        for label, word in labelled_words:
            state = 0
            for byte in word:
                state = arcs.setdefault(state << 8 | byte, len(arcs) + 1)
            final_labels[state] = label
        # Arc i leads to state i + 1.
        self._arcs = pd.Index(list(arcs), dtype=np.int64)
        self._labels = np.full(len(arcs) + 1, -1)
        self._labels[list(final_labels)] = list(final_labels.values())

    def longest_matches(self, texts: RaggedArray) -> np.ndarray:
        """Return the label of the longest match starting at each byte, or -1. Matches never cross text boundaries."""
        longest = np.full(len(texts.values), -1)
        stops = np.repeat(texts.offsets[1:], texts.sizes)
        starts = np.arange(len(longest))
        states = np.zeros(len(longest), np.int64)
        depth = 0
        while len(starts):
            states = (
                self._arcs.get_indexer(states << 8 | texts.values[starts + depth]) + 1
            )
            labels, depth = self._labels[states], depth + 1
            matched = np.flatnonzero(labels >= 0)
            longest[starts[matched]] = labels[matched]
            active = np.flatnonzero((states > 0) & (starts + depth < stops[starts]))
            starts, states = starts[active], states[active]
        return longest


class Normaliser:
    """Applies the model's rewrite rules (leftmost-longest match) and whitespace handling."""

    def __init__(self, model: ModelProto):
        spec = model.normalizer_spec
        self.adds_space = spec.add_dummy_prefix
        self.trims = spec.remove_extra_whitespaces
        rules = []
        if spec.precompiled_charsmap:
            rules = SentencePieceNormalizer(
                model_proto=model.SerializeToString()
            ).decompile()
        sources = [source.encode() for source, _ in rules]
        self._rules = ByteTrie(enumerate(sources, 256)) if rules else None
        # The first 256 rules are identity mappings, one per byte value.
        self._source_sizes = np.array([1] * 256 + list(map(len, sources)))
        self._targets = RaggedArray.of_lists(
            [*zip(range(256)), *(target.encode() for _, target in rules)], np.uint8
        )

    def __call__(self, texts: pa.Array) -> RaggedArray:
        texts = texts.fill_null("").cast(pa.large_string())
        normalised = (
            self._rewrite(RaggedArray.of_binary(texts)).binary.view(pa.large_string())
            if self._rules
            else texts
        )
        if self.trims:
            normalised = pc.ascii_ltrim(
                pc.replace_substring_regex(normalised, "  +", " "), " "
            )
        normalised = pc.replace_substring(normalised, SPACE_MARKER, " ")
        if self.adds_space:
            normalised = pc.if_else(
                pc.equal(texts, ""),
                normalised,
                pc.binary_replace_slice(normalised, 0, 0, " "),
            )
        return RaggedArray.of_binary(
            pc.ascii_rtrim(normalised, " ") if self.trims else normalised
        )

    def _rewrite(self, texts: RaggedArray) -> RaggedArray:
        rules = np.maximum(self._rules.longest_matches(texts), texts.values)
        sizes = self._source_sizes[rules]
        applies = np.ones(len(rules), bool)
        for start in np.flatnonzero(sizes > 1).tolist():
            if applies[start]:
                applies[start + 1 : start + sizes[start]] = False
        return self._targets.take(rules[applies]).joined(
            np.searchsorted(np.flatnonzero(applies), texts.offsets)
        )


class PairAcceptor:
    """Accepts adjacent pieces if BPE would not merge across their boundary. Arcs are computed lazily and cached."""

    _CACHE_SLOTS = 2_097_143

    def __init__(self, pieces: dict[str, int], scores: np.ndarray):
        self._size = len(scores)
        merges = {
            pieces[text[:split]] * self._size + pieces[text[split:]]: scores[piece]
            for text, piece in pieces.items()
            for split in range(1, len(text))
            if text[:split] in pieces and text[split:] in pieces
        }
        self._merges = pd.Index(list(merges), dtype=np.int64)
        self._merge_scores = np.array([*merges.values(), -np.inf])

        steps: list[tuple[float, int, int]] = []
        self._first_step, self.reachable = np.zeros(self._size, np.int64), np.zeros(
            self._size, bool
        )
        piece_scores = {text: float(scores[piece]) for text, piece in pieces.items()}
        for text, piece in pieces.items():
            self._first_step[piece] = len(steps)
            steps += [
                (score, pieces[left], pieces[right])
                for score, left, right in _iter_bpe_merges(text, piece_scores)
            ]
            self.reachable[piece] = steps[-1][1] == piece
        self._next_scores, self._left_ends, self._right_ends = map(
            np.array, zip(*steps)
        )
        self._cache: np.ndarray | None = None

    def accepts(self, left_pieces: np.ndarray, right_pieces: np.ndarray) -> np.ndarray:
        if self._cache is None:
            self._cache = np.full(self._CACHE_SLOTS, -1)
        pair_keys = left_pieces * self._size + right_pieces
        entries = self._cache[pair_keys % self._CACHE_SLOTS]
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            new_entries = new_keys << 1 | self._stay_apart(
                *np.divmod(new_keys, self._size)
            )
            self._cache[new_keys % self._CACHE_SLOTS], entries[cache_misses] = (
                new_entries,
                new_entries[inverse],
            )
        return entries & 1 == 1

    def _stay_apart(
        self, left_pieces: np.ndarray, right_pieces: np.ndarray
    ) -> np.ndarray:
        """Replay both pieces' merges in BPE order and return True where no cross-boundary merge takes priority."""
        accepted = np.zeros(len(left_pieces), bool)
        pending = np.arange(len(left_pieces))
        left = self._first_step[left_pieces]
        right = self._first_step[right_pieces]
        while len(pending):
            boundary_keys = self._right_ends[left] * self._size + self._left_ends[right]
            boundary_scores = self._merge_scores[
                self._merges.get_indexer(boundary_keys)
            ]
            left_scores = self._next_scores[left]
            right_scores = self._next_scores[right]
            finished = (
                np.maximum(np.maximum(left_scores, right_scores), boundary_scores)
                == -np.inf
            )
            accepted[pending[finished]] = True
            active = ~finished & (
                (boundary_scores <= left_scores) | (boundary_scores < right_scores)
            )
            left = (left + (left_scores >= right_scores))[active]
            right = (right + (left_scores < right_scores))[active]
            pending = pending[active]
        return accepted


def _iter_bpe_merges(
    text: str, piece_scores: dict[str, float]
) -> Iterable[tuple[float, str, str]]:
    """Yield the next merge's score and the first and last symbols at each step of BPE-encoding the text."""
    symbols = list(text)
    while True:
        scores = [
            piece_scores.get(left + right, -np.inf) for left, right in pairwise(symbols)
        ]
        best_score = max(scores, default=-np.inf)
        yield best_score, symbols[0], symbols[-1]
        if best_score == -np.inf:
            return
        pos = scores.index(best_score)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]


class PieceTransducer:
    """A transducer compiled from a serialised BPE or unigram model with byte fallback.

    Raises:
        InputError: If the model is unsupported, including models with user-defined or unused pieces.
    """

    def __init__(self, serialised_model: bytes):
        model = ModelProto.FromString(serialised_model)
        piece_types = np.array([piece.type for piece in model.pieces])
        texts = [piece.piece.replace(SPACE_MARKER, " ") for piece in model.pieces]
        pieces = {
            texts[piece]: piece
            for piece in np.flatnonzero(piece_types == _Piece.NORMAL).tolist()
        }
        byte_pieces = {
            int(texts[piece][1:-1], 16): piece
            for piece in np.flatnonzero(piece_types == _Piece.BYTE).tolist()
        }
        _validate_model(model, pieces, len(byte_pieces))

        self.normalise = Normaliser(model)
        self.unknown_id = model.trainer_spec.unk_id
        self.splits_at_spaces = not any(" " in text.lstrip(" ") for text in pieces)
        self.opens_with_space = np.array([text.startswith(" ") for text in texts])
        surfaces = {piece: text.encode() for text, piece in pieces.items()}
        surfaces |= {piece: bytes([byte]) for byte, piece in byte_pieces.items()}
        surfaces[self.unknown_id] = model.trainer_spec.unk_surface.encode()
        self.surfaces = RaggedArray.of_lists(
            [surfaces.get(piece, b"") for piece in range(len(texts))], np.uint8
        )

        scores = np.array([piece.score for piece in model.pieces])
        self._pairs = (
            PairAcceptor(pieces, scores)
            if model.trainer_spec.model_type == TrainerSpec.BPE
            else None
        )
        self._weights = np.ones(len(texts)) if self._pairs else -scores
        if self._pairs:
            pieces = {
                text: piece
                for text, piece in pieces.items()
                if self._pairs.reachable[piece]
            }
        self._lexicon = ByteTrie(
            (piece, text.encode()) for text, piece in pieces.items()
        )
        self._byte_pieces = np.array([byte_pieces[byte] for byte in range(256)])
        # A position's outgoing arcs are the prefixes of its longest matching piece, shortest first.
        arcs = [[piece] for piece in range(len(texts))]
        for text, piece in pieces.items():
            arcs[piece] = [
                pieces[text[:end]]
                for end in range(1, len(text) + 1)
                if text[:end] in pieces
            ]
        self._arcs = RaggedArray.of_lists(arcs, np.int64)

    def shortest_paths(self, texts: RaggedArray) -> RaggedArray:
        """Return the piece ids on the shortest lattice path for each normalised text.

        Every path goes through the positions that no arc spans. The segments between
        them are independent, so they are processed in lockstep, one character at a time.
        """
        longest = self._lexicon.longest_matches(texts)
        sizes = self.surfaces.sizes
        longest = np.where(longest < 0, self._byte_pieces[texts.values], longest)
        positions = np.arange(len(longest))
        stops = (
            np.flatnonzero(
                np.maximum.accumulate(positions + sizes[longest]) == positions + 1
            )
            + 1
        )
        starts = np.append(0, stops)[:-1]
        last_piece = self._relax(longest, starts, stops)

        on_path = np.zeros(len(longest) + 1, bool)
        while len(stops):
            on_path[stops] = True
            stops = stops - sizes[last_piece[stops]]
            starts, stops = starts[stops > starts], stops[stops > starts]
        ends = np.flatnonzero(on_path)
        return RaggedArray(
            last_piece[ends].astype(np.int32),
            np.searchsorted(ends, texts.offsets, "right"),
        )

    def _relax(
        self, longest: np.ndarray, positions: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return Viterbi backpointers: the last piece on the shortest path to each position from its segment start."""
        distance = np.full(len(longest) + 1, np.inf)
        last_piece = np.zeros(len(longest) + 1, np.int64)
        path_costs = np.zeros(len(positions))
        prev_pieces = None
        while prev_pieces is None or len(positions) >= _MIN_VECTORISED_SEGMENTS:
            out_arcs = ragged_ranges(
                self._arcs.offsets[longest[positions]],
                self._arcs.sizes[longest[positions]],
            )
            pieces = self._arcs.values[out_arcs.values]
            sources = out_arcs.owners
            targets = positions[sources] + self.surfaces.sizes[pieces]
            costs = path_costs[sources] + self._weights[pieces]
            improved = np.flatnonzero(costs < distance[targets])
            if self._pairs and prev_pieces is not None:
                improved = improved[
                    self._pairs.accepts(
                        prev_pieces[sources[improved]], pieces[improved]
                    )
                ]
            distance[targets[improved]], last_piece[targets[improved]] = (
                costs[improved],
                pieces[improved],
            )

            positions = targets[out_arcs.offsets[:-1]]
            positions, stops = positions[positions < stops], stops[positions < stops]
            path_costs = distance[positions]
            prev_pieces = last_piece[positions]
        for start, stop in zip(positions, stops):
            tail = slice(start, stop + 1)
            last_piece[tail] = self._relax_alone(
                *(values[tail].tolist() for values in (longest, distance, last_piece))
            )
        return last_piece

    def _relax_alone(
        self, longest: list[int], distance: list[float], last_piece: list[int]
    ) -> list[int]:
        """Scalar version of ``_relax`` for the remainder of one long segment, such as a run of a single letter."""

        @cache
        def get_outgoing_arcs(
            prev_piece: int, longest_piece: int
        ) -> list[tuple[int, int, float]]:
            pieces = self._arcs[longest_piece]
            if self._pairs:
                pieces = pieces[
                    self._pairs.accepts(np.full(len(pieces), prev_piece), pieces)
                ]
            return list(
                zip(
                    pieces.tolist(),
                    self.surfaces.sizes[pieces].tolist(),
                    self._weights[pieces].tolist(),
                )
            )

        for pos in range(len(distance) - 1):
            for piece, size, weight in (
                get_outgoing_arcs(last_piece[pos], longest[pos])
                if distance[pos] < np.inf
                else ()
            ):
                if distance[pos] + weight < distance[pos + size]:
                    distance[pos + size], last_piece[pos + size] = (
                        distance[pos] + weight,
                        piece,
                    )
        return last_piece


def _validate_model(
    model: ModelProto, pieces: dict[str, int], n_byte_pieces: int
) -> None:
    requirements = {
        "the BPE or unigram type": model.trainer_spec.model_type
        in (TrainerSpec.BPE, TrainerSpec.UNIGRAM),
        "byte fallback": model.trainer_spec.byte_fallback and n_byte_pieces == 256,
        "spaces marked": model.normalizer_spec.escape_whitespaces,
        "spaces before words": not model.trainer_spec.treat_whitespace_as_suffix,
        "no rules for decoding": not model.denormalizer_spec.precompiled_charsmap,
        "no user-defined or unused pieces": not {p.type for p in model.pieces}
        & {_Piece.USER_DEFINED, _Piece.UNUSED},
        "a piece for each character of its pieces": set("".join(pieces))
        <= pieces.keys(),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise InputError(f"The SentencePiece model must have {', '.join(unmet)}")
