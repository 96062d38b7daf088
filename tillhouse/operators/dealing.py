"""Join a fact table to several large dimensions while shuffling the facts only once.

The caller chooses how the facts are partitioned. Each partition then receives only the dimension rows for its join
keys, which never outnumber its fact rows. Hot keys need no salting, as their dimension rows are replicated to every
partition that uses them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame

from tillhouse.sources.sizing import fits_broadcast

_TASK_COLUMN = "_task"


@dataclass(frozen=True)
class DealtFacts:
    """A fact table split into `tasks` partitions.

    `labelled` holds the facts with their partition ids before the shuffle, and `joined` holds the shuffled facts with
    all joins so far applied.
    """

    labelled: DataFrame
    joined: DataFrame
    tasks: int

    @classmethod
    def of(
        cls, facts: DataFrame, partition_id: Column, n_partitions: int
    ) -> "DealtFacts":
        """Partition materialized facts. Each lookup rereads them, so `partition_id` must depend only on row values."""
        with_partition_id = facts.withColumn(_TASK_COLUMN, partition_id.cast("int"))
        return cls(
            with_partition_id,
            with_partition_id.repartitionById(n_partitions, _TASK_COLUMN),
            n_partitions,
        )

    @property
    def rows(self) -> DataFrame:
        return self.joined.drop(_TASK_COLUMN)

    def lookup(
        self, dimension: DataFrame, join_key: str, how: str = "left"
    ) -> "DealtFacts":
        """Left or inner join a dimension on `join_key`, which must have the same name on both sides."""
        if fits_broadcast(dimension):
            return replace(self, joined=self.joined.join(dimension, join_key, how))
        return self.with_answers(
            [join_key], lambda keys: keys.join(dimension, join_key), how
        )

    def with_answers(
        self,
        key_cols: Sequence[str],
        lookup_fn: Callable[[DataFrame], DataFrame],
        how: str = "left",
    ) -> "DealtFacts":
        """Apply `lookup_fn` to each partition's distinct non-null keys and join the result back to the facts.

        `lookup_fn` must preserve all its input columns.
        """
        join_cols = [_TASK_COLUMN, *key_cols]
        lookup_df = lookup_fn(
            self.labelled.select(join_cols).dropna(subset=list(key_cols)).distinct()
        )
        copartitioned = lookup_df.repartitionById(self.tasks, _TASK_COLUMN).hint(
            "shuffle_hash"
        )
        return replace(self, joined=self.joined.join(copartitioned, join_cols, how))
