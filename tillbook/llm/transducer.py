"""A SentencePiece model as a cascade of weighted finite-state transducers, composed in this order:

    input -> character rules -> space marks -> lexicon with byte fallback -> junctions

Weights are in the tropical semiring, and the encoding is the shortest path. In a unigram model, a
piece's weight is its negated score and all junctions have weight 0. A BPE model's scores are merge
priorities, not costs. However, a sequence of pieces is the BPE encoding of its text if and only if
every adjacent pair is the encoding of its own text (Berglund, Martens and van der Merwe, CIAA 2024).
BPE junctions therefore have weight 0 or infinity, and the only finite path is the one that merging
would produce. User-defined pieces are never merged in a BPE model, and have lower weights than all
other pieces in a unigram model.

The composition is built lazily, only for the states an input reaches, and for many inputs at once.
"""

from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    from_byte_buffer,
    encode_by_parts,
    offsets_to_segment_ids,
    to_byte_buffer,
)
from tillbook.llm.character_map import CharacterMap, select_leftmost_matches
from tillbook.llm.characters import mix64
from tillbook.llm.piece_model import (
    BPE,
    BYTE,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
    parse_model,
)

_START, _IN_WORD, _IN_GAP = _STATES = range(3)
_BYTES_PER_LATTICE = 200_000
_JUNCTION_CACHE_SIZE = 1 << 21
# Vectorised steps pay off up to a typical word length, and beyond it while this many segments remain.
_ORDINARY_BYTES, _PARTS_PER_STEP = 64, 16
# Unigram models: the penalty added to the maximum piece weight for an unknown character, and the
# bonus subtracted from a user-defined piece's weight for each byte after the first.
_UNKNOWN_PENALTY, _USER_BONUS = 10, 0.1


class Normaliser:
    """Applies character rules, escapes spaces, adds the leading space and removes extra spaces."""

    def __init__(self, model: PieceModel):
        space_mark = SPACE_MARK.encode()
        rules = model.character_rules
        protected = [
            piece.text.encode() for piece in model.pieces if piece.kind == USER_DEFINED
        ]
        self.characters = CharacterMap(rules, protected) if rules else None
        self.prefixes = pa.array(
            ["", SPACE_MARK * model.adds_prefix], pa.large_string()
        )
        self.squeezes = model.squeezes_spaces
        prefix_by_state = {
            _START: b"",
            _IN_WORD: b"",
            _IN_GAP: space_mark * self.squeezes,
        }
        outputs = [
            prefix_by_state[state] + bytes([byte])
            for state in _STATES
            for byte in range(256)
        ]
        for state in _STATES:
            outputs[256 * state + ord(" ")] = (
                b"" if self.squeezes else prefix_by_state[state] + space_mark
            )
        self.outputs = pa.array(outputs, pa.large_binary())

    def apply(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # A non-empty text gets its leading space even if the rules then delete all its characters.
        prefixes = self.prefixes.take(np.sign(np.diff(offsets)))
        if self.characters:
            data, offsets = self.characters.apply(data, offsets)
        escaped = from_byte_buffer(*self._mark_spaces(data, offsets)).view(
            pa.large_string()
        )
        texts = pc.binary_join_element_wise(
            prefixes, escaped, pa.scalar("", pa.large_string())
        )
        return to_byte_buffer(
            pc.utf8_rtrim(texts, SPACE_MARK) if self.squeezes else texts
        )

    def _mark_spaces(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        in_word = data != ord(" ")
        states = np.where(np.roll(in_word, 1), np.uint16(_IN_WORD), np.uint16(_IN_GAP))
        text_starts = offsets[:-1]
        if self.squeezes:
            non_space_positions = np.append(np.flatnonzero(in_word), len(data))
            text_starts = non_space_positions[
                np.searchsorted(non_space_positions, text_starts)
            ]
        states[text_starts[text_starts < offsets[1:]]] = _START
        output_data, output_offsets = to_byte_buffer(
            self.outputs.take(256 * states + data)
        )
        return output_data, output_offsets[offsets]


class Lexicon:
    """A byte-level trie of the pieces, with byte fallback arcs for out-of-vocabulary characters.

    In a model without byte fallback, those arcs emit the unknown piece.
    """

    def __init__(self, model: PieceModel):
        piece_bytes = {
            piece_id: piece.text.encode()
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind in (NORMAL, USER_DEFINED)
        }
        self.user_defined = np.array(
            [piece.kind == USER_DEFINED for piece in model.pieces]
        )
        prefixes = {
            text[:end] for text in piece_bytes.values() for end in range(len(text) + 1)
        }
        states = {prefix: state for state, prefix in enumerate(sorted(prefixes))}
        self.transitions = np.zeros(256 * len(states), np.min_scalar_type(len(states)))
        self.separable = np.ones((256, 256), bool)
        self.separable[:, 0x80:0xC0] = False
        for prefix in prefixes - {b""}:
            self.transitions[256 * states[prefix[:-1]] + prefix[-1]] = states[prefix]
            if len(prefix) > 1:
                self.separable[prefix[-2], prefix[-1]] = False

        self.outputs = np.full(len(states), -1, np.int32)
        self.outputs[[states[text] for text in piece_bytes.values()]] = list(
            piece_bytes
        )
        self.lengths = np.ones(len(model.pieces), np.int32)
        self.lengths[list(piece_bytes)] = [len(text) for text in piece_bytes.values()]
        fallback_ids = {
            piece.text: i for i, piece in enumerate(model.pieces) if piece.kind == BYTE
        }
        self.unknown = [piece.kind for piece in model.pieces].index(UNKNOWN)
        self.falls_back = bool(fallback_ids)
        self.byte_pieces = np.array(
            [fallback_ids.get(f"<0x{byte:02X}>", self.unknown) for byte in range(256)],
            np.int32,
        )

    def arcs(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and piece id of every lattice arc. No arc ends past ``limits[start]``."""
        is_lead_byte = data & 0xC0 != 0x80
        char_indices = np.cumsum(is_lead_byte) - 1
        char_starts = np.flatnonzero(is_lead_byte)
        starts = char_starts
        states = np.zeros(len(char_starts), np.intp)
        depth = 0
        matches, has_piece = [], np.zeros(len(data), bool)
        while len(starts):
            states = self.transitions[256 * states + data[starts + depth]].astype(
                np.intp
            )
            pieces, depth = self.outputs[states], depth + 1
            accepting = np.flatnonzero(pieces >= 0)
            matches.append((match_starts := starts[accepting], pieces[accepting]))
            has_piece[
                match_starts[
                    char_indices[match_starts] == char_indices[match_starts + depth - 1]
                ]
            ] = True
            active = np.flatnonzero((states > 0) & (starts + depth < limits[starts]))
            starts, states = starts[active], states[active]
        unknown_positions = np.flatnonzero(~has_piece[char_starts][char_indices])
        matches.append((unknown_positions, self.byte_pieces[data[unknown_positions]]))
        return tuple(map(np.concatenate, zip(*matches, strict=True)))

    def frozen(
        self, starts: np.ndarray, pieces: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the leftmost-longest user-defined pieces and drop the arcs that overlap them."""
        ends = starts + self.lengths[pieces]
        user_arcs = np.flatnonzero(self.user_defined[pieces])[::-1]
        selected = user_arcs[
            select_leftmost_matches(starts[user_arcs], ends[user_arcs])
        ]
        keep_mask = np.searchsorted(starts[selected], ends) == np.searchsorted(
            ends[selected], starts, "right"
        )
        keep_mask[selected] = True
        return starts[keep_mask], pieces[keep_mask]


class JunctionAcceptor:
    """Accepts pieces that can be adjacent in a BPE encoding. Its state is the previous piece.

    For each piece, it stores the priority of every merge that builds it, and the first and last
    symbol at each step. There are around a billion arcs, so they are computed lazily and recent
    results are cached.
    """

    def __init__(self, model: PieceModel):
        vocab = {
            piece.text: i
            for i, piece in enumerate(model.pieces)
            if piece.kind == NORMAL
        }
        self.size = len(model.pieces)
        shape = (self.size, max(map(len, vocab)))
        self.priorities = np.full(shape, -np.inf, np.float32)
        self.heads = np.repeat(np.arange(self.size)[:, None], shape[1], axis=1)
        self.tails = self.heads.copy()
        self.buildable = np.ones(self.size, bool)
        merges = {self.size**2: -np.inf}
        for text, piece in vocab.items():
            for split in range(1, len(text)):
                if text[:split] in vocab and text[split:] in vocab:
                    pair = vocab[text[:split]] * self.size + vocab[text[split:]]
                    merges[pair] = model.pieces[piece].score
            symbols = list(text)
            for step in range(len(text)):
                self.heads[piece, step], self.tails[piece, step] = (
                    vocab[symbols[0]],
                    vocab[symbols[-1]],
                )
                candidates = [
                    (model.pieces[vocab[left + right]].score, -i)
                    for i, (left, right) in enumerate(pairwise(symbols))
                    if left + right in vocab
                ]
                if not candidates:
                    break
                self.priorities[piece, step], i = max(candidates)
                symbols[-i : 2 - i] = [symbols[-i] + symbols[1 - i]]
            self.buildable[piece] = len(symbols) == 1
        self.merge_pairs = np.array(sorted(merges))
        self.merge_priorities = np.array(
            [merges[pair] for pair in sorted(merges)], np.float32
        )
        self.remembered = np.full(_JUNCTION_CACHE_SIZE, -1, np.int64)

    def allowed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) * self.size + right
        slots = (mix64(pairs.view(np.uint64)) % _JUNCTION_CACHE_SIZE).view(np.int64)
        entries = self.remembered[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            entries[misses] = 2 * pairs[misses] + self._stay_apart(
                left[misses], right[misses]
            )
            self.remembered[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by priority to check that no cross-boundary merge comes first."""
        unmerged = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_steps, right_steps = np.zeros((2, len(left)), np.intp)
        while len(pending):
            left_idx = left[pending], left_steps[pending]
            right_idx = right[pending], right_steps[pending]
            boundary_pairs = self.tails[left_idx] * self.size + self.heads[right_idx]
            merge_idx = np.searchsorted(self.merge_pairs, boundary_pairs)
            boundary_priority = np.where(
                self.merge_pairs[merge_idx] == boundary_pairs,
                self.merge_priorities[merge_idx],
                -np.inf,
            )
            left_priority = self.priorities[left_idx]
            right_priority = self.priorities[right_idx]
            unmerged[pending] = (boundary_priority <= left_priority) | (
                boundary_priority < right_priority
            )
            left_steps[pending] += left_priority >= right_priority
            right_steps[pending] += left_priority < right_priority
            pending = pending[
                unmerged[pending]
                & (np.maximum(left_priority, right_priority) > -np.inf)
            ]
        return unmerged


class PieceTransducer:
    """Encodes text with the full cascade: normaliser, lexicon and, for BPE, junction acceptor."""

    def __init__(self, model: PieceModel):
        self.normaliser = Normaliser(model)
        self.lexicon = Lexicon(model)
        self.junctions = JunctionAcceptor(model) if model.algorithm == BPE else None
        if self.junctions:
            self.weights = np.where(self.junctions.buildable, 1, np.inf)
        else:
            self.weights = -np.array([piece.score for piece in model.pieces])
            is_user_defined = self.lexicon.user_defined
            self.weights[is_user_defined] = -_USER_BONUS * (
                self.lexicon.lengths[is_user_defined] - 1
            )
            self.weights[self.lexicon.byte_pieces] = (
                self.weights.max() + _UNKNOWN_PENALTY
            )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the piece ids on each text's shortest path.

        Texts are split into independent segments at byte boundaries that no arc can span.
        """
        data, offsets = self.normaliser.apply(*to_byte_buffer(texts))
        can_split = self.lexicon.separable[data[:-1], data[1:]]
        paths = encode_by_parts(data, offsets, can_split, self._encode_parts)
        return (
            paths
            if self.lexicon.falls_back
            else _collapse_runs(paths, self.lexicon.unknown)
        )

    def _encode_parts(self, segments: pa.LargeBinaryArray) -> pa.ListArray:
        offsets = to_byte_buffer(segments)[1]
        batch_starts = np.searchsorted(
            offsets, np.arange(0, offsets[-1] + 1, _BYTES_PER_LATTICE)
        )
        batches = (
            segments[start:end]
            for start, end in pairwise([*batch_starts, len(segments)])
        )
        return pa.concat_arrays(
            [self._shortest_paths(*to_byte_buffer(batch)) for batch in batches]
        )

    def _shortest_paths(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Find all segments' shortest paths, relaxing arcs in order of offset within their segment.

        Tracking one best arc per position is enough: BPE has a single finite path to each position,
        and without junctions the previous piece doesn't matter.
        """
        segment_ids = offsets_to_segment_ids(offsets)
        starts, pieces = self.lexicon.arcs(data, offsets[1:][segment_ids])
        if self.junctions and self.lexicon.user_defined.any():
            starts, pieces = self.lexicon.frozen(starts, pieces)
        # Only the first byte of an unknown character carries its weight.
        weights = np.where(data[starts] & 0xC0 == 0x80, 0, self.weights[pieces])
        depths = starts - offsets[segment_ids[starts]]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        sorted_lengths = np.sort(np.diff(offsets))[::-1]
        vectorised_depth = sorted_lengths[_PARTS_PER_STEP:].max(initial=_ORDINARY_BYTES)
        order, tail = np.split(order, [np.count_nonzero(depths < vectorised_depth)])
        distance = np.full(len(data) + 1, np.inf)
        last_piece = np.zeros(len(data) + 1, np.int32)
        for step, arcs in enumerate(
            np.split(order, np.flatnonzero(np.diff(depths[order])) + 1)
        ):
            start, piece = starts[arcs], pieces[arcs]
            end = start + self.lexicon.lengths[piece]
            weight = weights[arcs]
            if step:
                weight += distance[start]
            if step and self.junctions:
                weight[~self.junctions.allowed(last_piece[start], piece)] = np.inf
            improved = np.flatnonzero(weight < distance[end])
            distance[end[improved]], last_piece[end[improved]] = (
                weight[improved],
                piece[improved],
            )
        remaining_arcs = zip(
            *(memoryview(field[tail]) for field in (starts, pieces, weights)),
            strict=True,
        )
        self._relax_singly(remaining_arcs, memoryview(distance), memoryview(last_piece))

        on_path = np.zeros(len(data) + 1, bool)
        positions = offsets[1:]
        segment_starts = offsets[:-1]
        while len(positions):
            on_path[positions] = True
            positions = positions - self.lexicon.lengths[last_piece[positions]]
            positions, segment_starts = (
                positions[positions > segment_starts],
                segment_starts[positions > segment_starts],
            )
        return to_list_array(last_piece[on_path], np.cumsum(on_path)[offsets])

    def _relax_singly(
        self,
        arcs: Iterable[tuple[int, int, float]],
        distance: memoryview,
        last_piece: memoryview,
    ) -> None:
        """Relax arcs one at a time for the few long segments, such as a long run of one letter."""

        @lru_cache(maxsize=1 << 16)
        def is_allowed(*pair: int) -> bool:
            return (
                not self.junctions
                or self.junctions.allowed(*np.array(pair)[:, None])[0]
            )

        lengths = memoryview(self.lexicon.lengths)
        for start, piece, arc_weight in arcs:
            end = start + lengths[piece]
            weight = distance[start] + arc_weight
            if weight < distance[end] and is_allowed(last_piece[start], piece):
                distance[end], last_piece[end] = weight, piece


@lru_cache(maxsize=1)
def compiled(content: bytes) -> PieceTransducer:
    """Compile a transducer from a model file's content, caching the latest result per process."""
    return PieceTransducer(parse_model(content))


def _collapse_runs(paths: pa.ListArray, piece_id: int) -> pa.ListArray:
    """Collapse consecutive occurrences of ``piece_id`` within each path into one."""
    ids = paths.values.to_numpy()
    offsets = paths.offsets.to_numpy()
    keep_mask = (ids != piece_id) | (np.roll(ids, 1) != piece_id)
    keep_mask[offsets[offsets < len(ids)]] = True
    return to_list_array(ids[keep_mask], lengths_to_offsets(keep_mask)[offsets])
