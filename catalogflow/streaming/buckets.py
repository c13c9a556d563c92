"""Hash buckets that can be split individually, without moving rows in other buckets."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET = "_bucket"
# Rows whose hashes still collide at this modulus share the same key, so further splits would not separate them.
MAX_MODULUS = 1 << 60


@dataclass(frozen=True)
class Buckets:
    """A layout in which each bucket holds the keys with `hash % modulus == remainder`. The initial modulus is `first`.

    Each entry in `splits` is (parent modulus, parent remainder, child modulus). The child modulus is the parent's times
    a power of two, so `modulus - first + remainder` is a unique bucket ID.
    """

    first: int
    splits: Sequence[Sequence[int]] = ()

    @property
    def count(self) -> int:
        """The total number of buckets, including empty ones."""
        return self.first + sum(
            child_modulus // modulus - 1 for modulus, _, child_modulus in self.splits
        )

    def place(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add each row's bucket ID as the `BUCKET` column."""
        remainders = defaultdict(list)
        for modulus, remainder, child_modulus in self.splits:
            remainders[modulus, child_modulus].append(f"{remainder}L")
        # A row matches the split of every ancestor of its bucket, and the latest split has the largest modulus.
        moduli = [
            F.when(
                F.expr(
                    f"pmod({BUCKET}, {modulus}L) IN ({', '.join(remainder_literals)})"
                ),
                child_modulus,
            )
            for (modulus, child_modulus), remainder_literals in remainders.items()
        ]
        modulus = (
            F.greatest(F.lit(self.first), *moduli) if moduli else F.lit(self.first)
        )
        hashed_df = df.withColumn(BUCKET, F.xxhash64(*keys))
        return hashed_df.withColumn(
            BUCKET, modulus - self.first + F.pmod(BUCKET, modulus)
        )

    def split(self, split_factors: Mapping[int, int]) -> "Buckets":
        """Return a new layout with each bucket ID in `split_factors` split into at least that many buckets."""
        splits = list(self.splits)
        for bucket_id, split_factor in split_factors.items():
            modulus = self.first << ((bucket_id // self.first + 1).bit_length() - 1)
            child_modulus = modulus << (split_factor - 1).bit_length()
            if child_modulus <= MAX_MODULUS:
                splits.append(
                    (modulus, bucket_id + self.first - modulus, child_modulus)
                )
        return Buckets(self.first, splits)
