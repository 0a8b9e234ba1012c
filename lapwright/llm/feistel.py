"""Format-preserving keyed permutations, implemented with built-in Spark SQL functions.

A value is an array of mixed-radix digits. The digits at even and odd indices form the two halves of a Feistel network.
Each round derives offsets from the key and one half with SHA-256, and adds them to the other half modulo the radices.
Every round can be inverted by subtraction, so the network is a permutation of the format's values.
"""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    conv,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    transform,
    when,
    zip_with,
)

from lapwright.llm.columns import let

PASSES = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A cipher that encrypts with ``key``, or decrypts if ``inverse``. Each ``tweak`` gives unrelated permutations."""

    key: str = field(repr=False)
    tweak: str = ""
    inverse: bool = False

    def digits(self, digits: Column, radices: Column) -> Column:
        """Apply the cipher to an array of digits, each in the range ``[0, radix)``."""
        derived_key = hashlib.sha256(f"{self.tweak}\0{self.key}".encode()).hexdigest()
        first_round, last_round = (PASSES - 1, 0) if self.inverse else (0, PASSES - 1)

        def apply_round(radices: Column, state: Column, round_number: Column) -> Column:
            def shift_digit(seed: Column, digit: Column, index: Column) -> Column:
                offset = conv(
                    sha2(concat(seed, index.cast("string")), 256).substr(1, 14), 16, 10
                ).cast("long")
                shifted = pmod(
                    digit - offset if self.inverse else digit + offset, radices[index]
                )
                return when(index % 2 == round_number % 2, shifted).otherwise(digit)

            other_half = F.filter(state, lambda _, index: index % 2 != round_number % 2)
            inputs = (
                value.cast("string") for value in (round_number, radices, other_half)
            )
            seed = sha2(concat_ws("|", lit(derived_key), *inputs), 256)
            return let(
                seed,
                lambda seed: transform(
                    state, lambda digit, index: shift_digit(seed, digit, index)
                ),
            )

        def apply_all_rounds(radices: Column) -> Column:
            rounds = sequence(lit(first_round), lit(last_round))
            initial_state = digits.cast("ARRAY<LONG>")
            return aggregate(
                rounds,
                initial_state,
                lambda state, round_number: apply_round(radices, state, round_number),
            )

        return let(radices, apply_all_rounds)

    def characters(self, value: Column, num_letters: int = 26) -> Column:
        """Apply the cipher to a string of digits and the first ``num_letters`` lowercase letters.

        Digits map to digits and letters map to letters.
        """

        def permute(codes: Column) -> Column:
            offsets = transform(codes, lambda code: when(code < 10, 0).otherwise(10))
            radices = transform(
                codes, lambda code: when(code < 10, 10).otherwise(num_letters)
            )
            digits = self.digits(
                zip_with(codes, offsets, lambda code, offset: code - offset), radices
            )
            characters = zip_with(
                digits,
                offsets,
                lambda digit, offset: conv((digit + offset).cast("string"), 10, 36),
            )
            return lower(array_join(characters, ""))

        characters = regexp_extract_all(value, lit("."), 0)
        return let(
            transform(characters, lambda char: conv(char, 36, 10).cast("int")), permute
        )
