"""SentencePiece normalization rules, such as NFKC, implemented as a byte-level transducer.

The model file stores the rules as a double-array trie of source strings, followed by their
replacements. The longest match applies at each position, and unmatched characters are unchanged.
User-defined pieces take precedence over all rules and are also left unchanged.
"""

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillbook.llm.batches import lengths_to_offsets, from_byte_buffer, to_byte_buffer

# Bit masks for the fields of a 32-bit trie unit, as defined by the file format.
_LABEL = 0x800000FF
_ENDS_RULE = 0x100
_FAR_OFFSET = 0x200
_VALUE = 0x7FFFFFFF
_UNCHANGED = -1


class CharacterMap:
    """Applies normalization rules to a batch of texts."""

    def __init__(self, rules: bytes, protected_pieces: Sequence[bytes]):
        pattern = b"|".join(
            map(re.escape, sorted(protected_pieces, key=len, reverse=True))
        )
        self.protected = re.compile(b"(?=(%b))" % pattern) if protected_pieces else None
        trie_bytes = int.from_bytes(rules[:4], "little")
        self.units = np.frombuffer(rules, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self.offsets = self.units >> 10 << np.where(self.units & _FAR_OFFSET, 8, 0)
        replacements = rules[4 + trie_bytes :].split(b"\0")
        self.outputs = pa.array(replacements, pa.large_binary())
        self.addresses = lengths_to_offsets([len(text) + 1 for text in replacements])

    def apply(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Normalize concatenated texts and return the resulting bytes and text offsets."""
        matches = np.hstack(
            [self._protected(data, text_offsets), self._rules(data, text_offsets)]
        )
        starts, ends, addresses = matches
        selected = select_leftmost_matches(starts, ends)
        selected = selected[addresses[selected] != _UNCHANGED]
        segment_offsets = np.unique(
            np.concatenate([text_offsets, starts[selected], ends[selected]])
        )
        segments = from_byte_buffer(data, segment_offsets)
        take_indices = np.arange(len(segments))
        replacement_indices = len(segments) + np.searchsorted(
            self.addresses, addresses[selected]
        )
        take_indices[np.searchsorted(segment_offsets, starts[selected])] = (
            replacement_indices
        )
        output, output_offsets = to_byte_buffer(
            pa.concat_arrays([segments, self.outputs]).take(take_indices)
        )
        return output, output_offsets[np.searchsorted(segment_offsets, text_offsets)]

    def _protected(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the longest user-defined piece match at each position, in ``_rules`` format."""
        spans = pairwise(text_offsets) if self.protected else ()
        matches = (
            match
            for span in spans
            for match in self.protected.finditer(data.data, *span)
        )
        return np.fromiter(
            ((*match.span(1), _UNCHANGED) for match in matches), (np.int64, 3)
        ).T

    def _rules(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the start, end and replacement address of every rule match, longest first."""
        starts = np.flatnonzero(self.units[self.offsets[0] ^ data] & _LABEL == data)
        text_ends = text_offsets[np.searchsorted(text_offsets, starts, "right")]
        states = np.full(len(starts), self.offsets[0])
        depth = 0
        matches = [np.zeros((3, 0), np.int64)]
        while len(starts):
            labels, depth = data[starts + depth], depth + 1
            arcs = states ^ labels
            has_arc = self.units[arcs] & _LABEL == labels
            states = arcs ^ self.offsets[arcs]
            is_final = has_arc & (self.units[arcs] & _ENDS_RULE > 0)
            matches.append(
                [
                    starts[is_final],
                    starts[is_final] + depth,
                    self.units[states[is_final]] & _VALUE,
                ]
            )
            is_active = has_arc & (starts + depth < text_ends)
            starts = starts[is_active]
            text_ends = text_ends[is_active]
            states = states[is_active]
        return np.concatenate(matches[::-1], axis=1)


def select_leftmost_matches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the indices of the leftmost non-overlapping matches, breaking ties by input order."""
    starts, first_indices = np.unique(starts, return_index=True)
    ends = ends[first_indices]
    # Only overlapping matches need to be checked in the loop.
    overlaps = starts[1:] < np.maximum.accumulate(ends)[:-1]
    overlap_indices = np.flatnonzero(overlaps)
    is_selected = np.ones(len(starts), bool)
    last_end = 0
    for i in np.union1d(overlap_indices, overlap_indices + 1):
        if starts[i] < last_end:
            is_selected[i] = False
        else:
            last_end = ends[i]
    return first_indices[is_selected]
