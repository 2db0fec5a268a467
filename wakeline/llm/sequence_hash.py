"""Polynomial rolling hashes that can be split and concatenated without access to the underlying sequences."""

import random
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SequenceHash:
    """Multi-lane polynomial hash. Each lane sums `hash(item) * base ** position` over a sequence, modulo a prime.

    Paired with sequence lengths, the hashes form a monoid: `H(a + b) = H(a) + H(b) * base ** len(a)`. The base is
    invertible, so a known prefix can also be removed. The product of two values below the prime must fit in 63 bits.
    """

    seed: int = 0
    lanes: int = 3
    prime: int = 2**31 - 1

    @property
    def lane_names(self) -> list[str]:
        """Field names of the fingerprint struct. A null fingerprint represents the empty sequence."""
        return [f"lane_{lane}" for lane in range(self.lanes)]

    def term(self, lane: str, item: str, position: str) -> Column:
        """Return the polynomial term that `item` at `position` contributes to a lane."""
        item_hash = f"pmod(xxhash64({self.seed}L, '{lane}', {item}), {self.prime})"
        return F.expr(f"{item_hash} * {self._power(lane, position)} % {self.prime}")

    def of_sums(self, sums: list[Column]) -> Column:
        """Build a fingerprint from the sum of terms in each lane."""
        return F.struct(
            *(
                F.pmod(total, self.prime).alias(lane)
                for lane, total in zip(self.lane_names, sums)
            )
        )

    def spliced(
        self, original: str, old_head: str, new_head: str, length_delta: str
    ) -> Column:
        """Return the fingerprint after replacing prefix `old_head` with `new_head`, `length_delta` items longer."""

        def get_lane(fingerprint: str, lane: str) -> str:
            return f"coalesce({fingerprint}.{lane}, 0)"

        tails = (
            f"({get_lane(original, lane)} - {get_lane(old_head, lane)})"
            for lane in self.lane_names
        )
        shifted = (
            f"{tail} * {self._power(lane, length_delta)}"
            for lane, tail in zip(self.lane_names, tails)
        )
        return self.of_sums(
            [
                F.expr(f"{get_lane(new_head, lane)} + {t}")
                for lane, t in zip(self.lane_names, shifted)
            ]
        )

    def _power(self, lane: str, exponent: str) -> str:
        """Build SQL for a modular power (possibly negative) of the lane's base, using a lookup table per hex digit."""
        base = random.Random(f"{self.seed} {lane}").randrange(2, self.prime - 1)
        product = "1L"
        for shift in range(0, self.prime.bit_length(), 4):
            table = ", ".join(
                str(pow(base, digit << shift, self.prime)) for digit in range(16)
            )
            digit = f"int(shiftright(pmod({exponent}, {self.prime - 1}), {shift}) & 15)"
            product = f"({product} * array({table})[{digit}] % {self.prime})"
        return product
