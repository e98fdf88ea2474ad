"""Keyed permutations of digit strings as Spark expressions.

Each Feistel round adds a keyed hash of one half of the digits to the other, alternating halves.
Every round is invertible, so the network is a permutation for any radices: it has no collisions and
needs no lookup table (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
"""

import hashlib
from collections.abc import Callable, Sequence
from string import digits as DIGITS

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat_ws,
    contains,
    conv,
    get,
    length,
    lit,
    pmod,
    position,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from modelcensus.functions.values import bind, named

NUM_ROUNDS = 10

# If at least half of all values are valid, a longer walk has probability at most 2 ** -64.
MAX_CYCLE_WALK_STEPS = 64


def cycle_walk(
    start: Column,
    permute: Callable[[Column], Column],
    is_valid: Callable[[Column], Column],
) -> Column:
    """Apply ``permute`` until the result is valid, giving a permutation of the valid values."""

    def step(state: Column, _: Column) -> Column:
        next_state = bind(
            permute(state["at"]), lambda x: struct(*named(at=x, fits=is_valid(x)))
        )
        return when(state["fits"], state).otherwise(next_state)

    initial_state = struct(*named(at=start, fits=lit(False)))
    return aggregate(sequence(lit(1), lit(MAX_CYCLE_WALK_STEPS)), initial_state, step)[
        "at"
    ]


class FeistelCipher:
    """A keyed format-preserving cipher. Each ``tweak`` selects an independent permutation."""

    def __init__(self, key: str, *, inverse: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = lit(hashlib.sha256(key.encode()).hexdigest())
        self._sign = -1 if inverse else 1

    def digits(self, digits: Column, radices: Column, tweak: Column) -> Column:
        """Permute an array of digits, each in [0, radix). Even and odd indices form the halves."""

        def apply_round(state: Column, round_index: Column) -> Column:
            def is_fixed(index: Column) -> Column:
                return (index + round_index) % 2 == 0

            def shift_digit(seed: Column, digit: Column, index: Column) -> Column:
                digest = sha2(concat_ws("|", seed, index), 256)
                offset = conv(substring(digest, 1, 14), 16, 10).cast("long")
                shifted = pmod(digit + self._sign * offset, radices[index])
                return when(is_fixed(index), digit).otherwise(shifted)

            fixed_half = F.filter(state, lambda _, i: is_fixed(i)).cast("string")
            seed = sha2(
                concat_ws("|", self._key, round_index, size(state), fixed_half, tweak),
                256,
            )
            return bind(
                seed, lambda s: transform(state, lambda d, i: shift_digit(s, d, i))
            )

        round_indices = lit(list(range(NUM_ROUNDS))[:: self._sign])
        return aggregate(round_indices, digits.cast("array<long>"), apply_round)

    def text(
        self, text: Column, tweak: Column, alphabets: Sequence[str] = (DIGITS,)
    ) -> Column:
        """Permute text, keeping each character in its alphabet. Other characters are unchanged."""

        def find_alphabet(char: Column) -> Column:
            matches = F.filter(
                lit(list(alphabets)), lambda alphabet: contains(alphabet, char)
            )
            return coalesce(get(matches, 0), char)

        def permute(chars: Column, char_alphabets: Column) -> Column:
            digits = zip_with(
                chars, char_alphabets, lambda c, alphabet: position(c, alphabet) - 1
            )
            radices = transform(char_alphabets, lambda alphabet: length(alphabet))
            permuted = bind(
                radices, lambda bound_radices: self.digits(digits, bound_radices, tweak)
            )
            output_chars = zip_with(
                char_alphabets,
                permuted,
                lambda alphabet, d: substr(alphabet, d + 1, lit(1)),
            )
            return array_join(output_chars, "")

        def classify_and_permute(chars: Column) -> Column:
            return bind(
                transform(chars, find_alphabet),
                lambda char_alphabets: permute(chars, char_alphabets),
            )

        return bind(split(text, ""), classify_and_permute)
