"""Materialized aggregates that are refreshed incrementally instead of recomputed from the full source."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame

from tallyhouse.functions.money import combine_high_low_bits, split_high_low_bits
from tallyhouse.functions.selections import build_selection_predicate
from tallyhouse.functions.text import quoted
from tallyhouse.loads.batches import pending_loads, filter_by_loads
from tallyhouse.operators.aggregates import NamedExpressions, named, summarize
from tallyhouse.operators.joins import (
    INTEGER_TYPES,
    semi_join,
    anti_join,
    filter_by_key_ranges,
)
from tallyhouse.operators.merge import MergedTable
from tallyhouse.plans.checkpoints import checkpoint_to_parquet
from tallyhouse.session import run_concurrently
from tallyhouse.sources.steps import Step
from tallyhouse.sources.stored import StoredTable, create_empty_df

# Maximum number of distinct values of a group key to push down as a scan filter before the join.
MAX_PUSHDOWN_VALUES = 100
_PUSHDOWN_TYPES = {*INTEGER_TYPES, "date", "string"}


@dataclass(frozen=True)
class IncrementalAggregate:
    """An aggregate with mergeable per-group state.

    Each component is a row-level SQL expression: a predicate to count, integer units to sum, or a value to take
    the min or max of. The state stays exact. ``results`` references the components by name to derive averages,
    ratios and rounded values at read time.
    """

    keys: Sequence[str]
    results: NamedExpressions
    counts: NamedExpressions = field(default_factory=dict)
    sums: NamedExpressions = field(default_factory=dict)
    minima: NamedExpressions = field(default_factory=dict)
    maxima: NamedExpressions = field(default_factory=dict)

    def as_states(self, df: DataFrame) -> DataFrame:
        """Convert each source row to a partial aggregation state."""
        state_exprs = {
            name: f"IF({condition}, 1L, 0L)" for name, condition in self.counts.items()
        }
        for name, units_expr in self.sums.items():
            state_exprs[f"{name}_high"], state_exprs[f"{name}_low"] = (
                split_high_low_bits(units_expr)
            )
        return df.selectExpr(
            *map(quoted, self.keys),
            *named({**state_exprs, **self.minima, **self.maxima}),
        )

    def merged(self, states: DataFrame) -> DataFrame:
        """Merge partial states into one state per group."""
        merge_functions = dict.fromkeys(self.minima, "min") | dict.fromkeys(
            self.maxima, "max"
        )
        state_columns = [name for name in states.columns if name not in self.keys]
        return summarize(
            states,
            self.keys,
            **{
                name: f"{merge_functions.get(name, 'sum')}({quoted(name)})"
                for name in state_columns
            },
        )

    @property
    def finishing(self) -> list[list[str]]:
        """The projections that, applied in order, convert merged states to keys and ``results``."""
        sum_exprs = {
            name: combine_high_low_bits(f"{name}_high", f"{name}_low")
            for name in self.sums
        }
        return [
            ["*", *named(sum_exprs)],
            [*map(quoted, self.keys), *named(self.results)],
        ]


class IncrementalView:
    """A materialized ``IncrementalAggregate`` over an append-only source.

    The table stores the aggregation state, and querying it by its SQL name returns the final results. If the
    table is partitioned, a load rewrites only the affected partitions.
    """

    def __init__(
        self, table: StoredTable, aggregate: IncrementalAggregate, source: DataFrame
    ):
        """Open the view, creating an empty one if it does not exist. Only the schema of ``source`` is used."""
        self.table = table
        self.aggregate = aggregate
        empty_states = aggregate.as_states(create_empty_df(table.spark, source.schema))
        table.create(
            aggregate.merged(empty_states).schema, shown_through=aggregate.finishing
        )

    def fold(self, df: DataFrame, step: Step) -> None:
        """Merge one load or batch, reading only its rows and the stored state. Skip it if already applied."""
        if not self.table.has_applied(step):
            self._absorb(self.aggregate.as_states(df), step)

    def catch_up(self, feed: DataFrame, load_column: str) -> None:
        """Merge the feed's ``pending_loads`` into the view, oldest first, committing after each load.

        Filtering for each load separately would scan the feed once per load. Instead, a single scan checkpoints
        the states partitioned by load, and each refresh reads only its partition and the stored view.
        """
        pending = pending_loads(self.table, feed, load_column)
        per_load_aggregate = replace(
            self.aggregate, keys=[*self.aggregate.keys, load_column]
        )
        new_states = per_load_aggregate.merged(
            per_load_aggregate.as_states(filter_by_loads(feed, pending, load_column))
        )
        states = checkpoint_to_parquet(new_states, partition_by=[load_column])
        with self.table.registering_once():
            for load in pending:
                self._absorb(
                    filter_by_loads(states, [load], load_column).drop(load_column), load
                )

    def read(self) -> DataFrame:
        """Return the view's results as of the last applied load."""
        return reduce(
            lambda df, exprs: df.selectExpr(*exprs),
            self.aggregate.finishing,
            self.table.read(),
        )

    def _absorb(self, states: DataFrame, step: Step) -> None:
        stored_states = self.table.read_partitions_of(states)
        self.table.replace_partitions(
            self.aggregate.merged(stored_states.unionByName(states)), step
        )


class CorrectableView:
    """An arbitrary aggregate over a ``MergedTable``, where upserts may move rows between groups.

    Aggregates such as max and distinct count do not support retraction, so the old and new groups of each changed
    row are recomputed from their source rows. All other groups keep their stored values.
    """

    def __init__(
        self,
        table: StoredTable,
        source: MergedTable,
        keys: NamedExpressions,
        measures: NamedExpressions,
    ):
        self.table = table
        self.source = source
        self.keys = keys
        self.measures = measures

    def rebuild(self) -> None:
        """Recompute all groups from the source."""
        self.table.replace(summarize(self.source.read(), self.keys, **self.measures))

    def apply(self, changes: DataFrame) -> None:
        """Upsert ``changes`` into the source and refresh the view.

        The view is committed first, so if a run fails between the two commits, a retry still finds the old row
        versions in the source.
        """
        staged_merge, staged_view = run_concurrently(
            self.table.spark,
            lambda: self.source.stage_merge(changes),
            lambda: self.table.stage(self.after(changes)),
        )
        self.table.swap(self.table.version.paths, staged_view)
        self.source.table.swap_partitions(staged_merge)

    def read(self) -> DataFrame:
        """Return the stored result."""
        return self.table.read()

    def after(self, changes: DataFrame) -> DataFrame:
        """Return the view with ``changes`` applied, reading the source for their key ranges and affected groups."""
        source_df = self.source.read()
        group_keys = list(self.keys)
        merge_keys = self.source.keys
        replaced_rows = semi_join(
            filter_by_key_ranges(self.source.read_near(changes), changes, merge_keys),
            changes,
            merge_keys,
        )
        affected_groups = checkpoint_to_parquet(
            summarize(replaced_rows.unionByName(changes), self.keys)
        )
        for group_key, key_expr in self.keys.items():
            key_values = [
                row[0]
                for row in summarize(affected_groups, [group_key]).take(
                    MAX_PUSHDOWN_VALUES + 1
                )
            ]
            if (
                len(key_values) <= MAX_PUSHDOWN_VALUES
                and dict(affected_groups.dtypes)[group_key] in _PUSHDOWN_TYPES
            ):
                source_df = source_df.where(
                    build_selection_predicate(key_expr, key_values)
                )
        group_rows = semi_join(
            source_df.selectExpr("struct(*) AS _row", *named(self.keys)),
            affected_groups,
            group_keys,
        )
        unchanged_rows = anti_join(
            group_rows.select("_row.*"), changes, self.source.keys
        )
        recomputed_groups = summarize(
            unchanged_rows.unionByName(changes), self.keys, **self.measures
        )
        return anti_join(self.read(), affected_groups, group_keys).unionByName(
            recomputed_groups
        )
