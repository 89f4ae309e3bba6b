"""Hash functions on 64-bit integers, as Spark expressions.

Randomized operators use several hash functions from one family, one per run or per sketch row. Each function is
selected by index. The index may be a column, so a single expression supports any number of runs.
"""

import random
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from trisketch.validation import require_positive

DEFAULT_PRIME = 8191
# The largest prime for which a * x + b stays well within 64 bits.
MAX_PRIME = 2**31 - 1
# Up to this prime, a * x + b is exact in doubles, which are faster because Spark does not check them for overflow.
_MAX_PRIME_IN_DOUBLES = 2**26


@dataclass(frozen=True)
class AffineHashes:
    """A family of hash functions ``((a * x + b) mod prime) mod num_buckets``, one for each ``(a, b)`` in ``pairs``.

    Values that are congruent modulo the prime collide under every function in the family.
    """

    pairs: tuple[tuple[int, int], ...]
    prime: int = DEFAULT_PRIME

    def __post_init__(self) -> None:
        object.__setattr__(self, "pairs", tuple((a, b) for a, b in self.pairs))
        require_positive(hashes=len(self.pairs))
        if not 2 <= self.prime <= MAX_PRIME:
            raise ValueError(
                f"prime must lie between 2 and {MAX_PRIME}, got {self.prime}"
            )
        for a, b in self.pairs:
            if not (0 < a < self.prime and 0 <= b < self.prime):
                raise ValueError(
                    f"hash pair ({a}, {b}) needs 0 < a < {self.prime} and 0 <= b < {self.prime}"
                )

    @classmethod
    def draw(
        cls, count: int, seed: int | str, prime: int = DEFAULT_PRIME
    ) -> "AffineHashes":
        """Generate ``count`` random hash functions. The result is deterministic for a given seed."""
        rng = random.Random(seed)
        return cls(
            tuple(
                (rng.randrange(1, prime), rng.randrange(prime)) for _ in range(count)
            ),
            prime,
        )

    def __len__(self) -> int:
        return len(self.pairs)

    def first(self, count: int) -> "AffineHashes":
        """Return a family containing the first ``count`` hash functions."""
        if not 1 <= count <= len(self):
            raise ValueError(f"cannot take {count} of {len(self)} hash pairs")
        return AffineHashes(self.pairs[:count], self.prime)

    def bucket(
        self, column: str, num_buckets: int | str, hash_index: int | str = 0
    ) -> Column:
        """Hash ``column`` to a bucket, preserving nulls. The other arguments are integers or column names."""
        type_suffix = "D" if self.prime <= _MAX_PRIME_IN_DOUBLES else "L"
        a, b = (
            f"array({', '.join(f'{n}{type_suffix}' for n in coeffs)})[{_to_sql_operand(hash_index)}]"
            for coeffs in zip(*self.pairs)
        )
        residue = f"bigint({a} * pmod({_to_sql_operand(column)}, {self.prime}) + {b}) % {self.prime}"
        return F.expr(f"int({residue} % {_to_sql_operand(num_buckets)})")


@dataclass(frozen=True)
class MixingHashes:
    """A family of ``count`` seeded hash functions that use all 64 bits, so no two values collide under all of them."""

    count: int
    seed: int

    def __post_init__(self) -> None:
        require_positive(hashes=self.count)

    def __len__(self) -> int:
        return self.count

    def bucket(
        self, column: str, num_buckets: int | str, hash_index: int | str = 0
    ) -> Column:
        """Hash ``column`` to a bucket, preserving nulls. The other arguments are integers or column names."""
        hash_expr = f"xxhash64({self.seed}L, int({_to_sql_operand(hash_index)}), bigint({_to_sql_operand(column)}))"
        return F.expr(
            f"nvl2({_to_sql_operand(column)}, int(pmod({hash_expr}, {_to_sql_operand(num_buckets)})), NULL)"
        )


HashFamily = AffineHashes | MixingHashes


def edge_group(
    src: Column | str, dst: Column | str, num_groups: int, seed: int
) -> Column:
    """Hash an edge to a group, ignoring its direction. Uses MD5 so that other tools can reproduce the split."""
    digest = F.md5(
        F.concat_ws(",", F.lit(seed), F.least(src, dst), F.greatest(src, dst))
    )
    if 16 % num_groups == 0:
        # Only the last of the eight hex digits affects the result, and converting all eight costs more than the hash.
        return F.instr(F.lit("123456789abcdef"), F.substring(digest, 8, 1)) % num_groups
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % num_groups).cast(
        "int"
    )


def deterministic_randint(
    bound: Column | int, seed: int, *key_columns: Column | str
) -> Column:
    """Return a pseudo-random integer from 0 to ``bound - 1``, determined by the seed and the key columns.

    Unlike ``rand``, it does not depend on partitioning, so a retried task produces the same values.
    """
    return F.pmod(F.xxhash64(F.lit(seed), *key_columns), F.lit(bound))


def _to_sql_operand(number_or_column: int | str) -> str:
    return (
        f"`{number_or_column}`"
        if isinstance(number_or_column, str)
        else f"{number_or_column:d}"
    )
