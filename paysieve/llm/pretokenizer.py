r"""Vectorized pretokenization for byte-level BPE, which merges only within a pre-token.

Pre-tokens are the matches of the standard split pattern,

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

implemented as a small finite-state machine over character classes. Each code point defines a state
transition function. Function composition is associative, so a prefix scan (Hillis and Steele, 1986)
computes the state at every position in a batch without a per-character loop.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from paysieve.llm.batches import TextBatch, all_characters, character_starts

# Character classes. Letters in contraction suffixes get their own, as does the last whitespace character
# before non-whitespace: a space there attaches to the next pre-token, and other whitespace forms its own.
LETTER, S_T_M_D, R_V, E, L, DIGIT, SYMBOL, APOSTROPHE, SPACE, LAST_BLANK, LAST_SPACE = (
    _CLASSES
) = range(11)
# States, named after the contents of the current pre-token so far.
(
    NOTHING,
    BLANK,
    WORD,
    NUMBER,
    SYMBOLS,
    SPACES,
    QUOTE,
    QUOTE_R_V,
    QUOTE_L,
    CONTRACTION,
) = _STATES = range(10)

_LETTERS = (LETTER, S_T_M_D, R_V, E, L)
# The state entered when a character of each class starts a pre-token.
_START_STATES = {
    **dict.fromkeys(_LETTERS, WORD),
    DIGIT: NUMBER,
    SYMBOL: SYMBOLS,
    APOSTROPHE: QUOTE,
    SPACE: SPACES,
    LAST_BLANK: BLANK,
    LAST_SPACE: NOTHING,
}
# Transitions that extend the current pre-token. All others start a new one.
_CONTINUATION_TRANSITIONS = {
    **{
        (state, letter): WORD
        for state in (BLANK, WORD, QUOTE_R_V, QUOTE_L)
        for letter in _LETTERS
    },
    **{(state, DIGIT): NUMBER for state in (BLANK, NUMBER)},
    **{
        (state, symbol): SYMBOLS
        for state in (BLANK, SYMBOLS, QUOTE)
        for symbol in (SYMBOL, APOSTROPHE)
    },
    (SPACES, SPACE): SPACES,
    (QUOTE, S_T_M_D): CONTRACTION,
    (QUOTE, R_V): QUOTE_R_V,
    (QUOTE, L): QUOTE_L,
    (QUOTE_R_V, E): CONTRACTION,
    (QUOTE_L, L): CONTRACTION,
}


@dataclass(frozen=True)
class Pretokenizer:
    """State machine lookup tables. Transition functions are indexed by ID, starting with one per character class."""

    class_of: np.ndarray
    composed: np.ndarray
    is_constant: np.ndarray
    outcome: np.ndarray
    begins_piece: np.ndarray

    def pieces(self, batch: TextBatch) -> TextBatch:
        """Split the batch's bytes into pre-tokens that never cross a text boundary."""
        code_points, offsets = batch.code_points()
        if not len(code_points):
            return TextBatch(batch.data, np.zeros(1, np.int64))
        text_starts = offsets[:-1][np.diff(offsets) > 0]
        classes = self._classes(code_points, text_starts)
        states = self._states(classes, text_starts)
        prev_states = np.roll(states, 1)
        prev_states[text_starts] = NOTHING
        is_start = self.begins_piece.take(prev_states * len(_CLASSES) + classes)
        # After an apostrophe, an r, v or l starts a new word unless the next character completes a contraction.
        is_start |= ((states == QUOTE_R_V) | (states == QUOTE_L)) & (
            np.roll(states, -1) != CONTRACTION
        )
        return TextBatch(
            batch.data,
            np.append(character_starts(batch.data).compress(is_start), len(batch.data)),
        )

    def _classes(self, code_points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        classes = self.class_of.take(code_points)
        ends_whitespace = classes != SPACE
        ends_whitespace[text_starts] = False
        last_whitespace = np.flatnonzero((classes[:-1] == SPACE) & ends_whitespace[1:])
        classes[last_whitespace] = np.where(
            code_points[last_whitespace] == ord(" "), LAST_BLANK, LAST_SPACE
        )
        return classes

    def _states(self, classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Compute each position's state by prefix scan, doubling its window until the composed function is constant."""
        function_ids = classes.copy()
        function_ids[text_starts] = self.composed[LAST_SPACE, classes[text_starts]]
        pending = np.flatnonzero(~self.is_constant.take(function_ids))
        stride = 1
        while pending.size:
            composed_ids = self.composed[
                function_ids[pending - stride], function_ids[pending]
            ]
            function_ids[pending] = composed_ids
            pending = pending[~self.is_constant.take(composed_ids)]
            stride = stride * 2
        return self.outcome.take(function_ids)


def build_pretokenizer() -> Pretokenizer:
    """Build the lookup tables from the closure of the per-class transition functions under composition."""
    transitions = [
        tuple(
            _CONTINUATION_TRANSITIONS.get(
                (state, char_class), _START_STATES[char_class]
            )
            for state in _STATES
        )
        for char_class in _CLASSES
    ]

    def compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
        return tuple(second[state] for state in first)

    functions = list(transitions)
    while new_functions := {
        compose(function, transition)
        for function in functions
        for transition in transitions
    } - set(functions):
        functions += sorted(new_functions)
    return Pretokenizer(
        class_of=_code_point_classes(),
        composed=np.array(
            [[functions.index(compose(a, b)) for b in functions] for a in functions],
            np.uint8,
        ),
        is_constant=np.array([len(set(function)) == 1 for function in functions]),
        outcome=np.array([function[NOTHING] for function in functions], np.uint8),
        begins_piece=np.array(
            [
                (state, char_class) not in _CONTINUATION_TRANSITIONS
                for state in _STATES
                for char_class in _CLASSES
            ]
        ),
    )


def _code_point_classes() -> np.ndarray:
    all_chars = all_characters()
    classes = np.full(len(all_chars), SYMBOL, np.uint8)
    for predicate, char_class in (
        (pc.utf8_is_alpha, LETTER),
        (pc.utf8_is_numeric, DIGIT),
        (pc.utf8_is_space, SPACE),
    ):
        classes[predicate(all_chars).to_numpy(zero_copy_only=False)] = char_class
    # Arrow treats the four information separators as whitespace; Unicode and the split pattern do not.
    classes[0x1C:0x20] = SYMBOL
    for characters, char_class in (
        ("stmd", S_T_M_D),
        ("rv", R_V),
        ("e", E),
        ("l", L),
        ("'", APOSTROPHE),
    ):
        classes[list(map(ord, characters))] = char_class
    return classes
