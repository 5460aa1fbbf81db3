"""Materialized views: persisted query results that change only when refreshed."""

from collections.abc import Iterable, Sequence
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame

from tallyhouse.functions.text import quoted
from tallyhouse.operators.aggregates import named
from tallyhouse.operators.joins import full_outer_join
from tallyhouse.sources.warehouse import Warehouse


class MaterializedView:
    """A SQL query over catalog tables, stored with its result. The result is queryable by the view's name."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._warehouse = warehouse
        self.table = warehouse.stored(name)

    @property
    def sources(self) -> dict[str, str]:
        """Source table names mapped to their signatures at the last refresh."""
        return self.table.properties["sources"]

    def define(self, query: str, sources: Iterable[str] = ()) -> None:
        """Create or replace the view.

        ``sources`` lists all warehouse tables and materialized views that the query reads. If it is omitted,
        staleness cannot be detected and ``refresh_views`` always refreshes the view.
        """
        signatures = self._signatures(sources)
        for source in signatures:
            self.table.spark.catalog.refreshTable(self._warehouse.qualified(source))
        self.table.replace(self.table.spark.sql(query), query=query, sources=signatures)

    def refresh(self) -> None:
        """Rerun the stored query. Readers see the previous result until the new one is committed."""
        self.define(self.table.properties["query"], self.sources)

    def is_current(self) -> bool:
        """Return whether the sources are known to be unchanged since the last refresh, without scanning them."""
        return bool(self.sources) and self.sources == self._signatures(self.sources)

    def read(self) -> DataFrame:
        """Return the stored result without reading the sources."""
        return self.table.read()

    def _signatures(self, sources: Iterable[str]) -> dict[str, str]:
        return {source: self._warehouse.signature(source) for source in sources}


def refresh_views(warehouse: Warehouse) -> list[str]:
    """Refresh the warehouse's stale materialized views in dependency order and return their names.

    Each view records its source signatures, so a rerun after an interruption skips views that are already current.
    """
    views = {
        name: MaterializedView(warehouse, name)
        for name in warehouse.stored_with("sources")
    }
    refreshed = []
    for name in TopologicalSorter(
        {name: view.sources for name, view in views.items()}
    ).static_order():
        if name in views and not views[name].is_current():
            views[name].refresh()
            refreshed.append(name)
    return refreshed


def find_stale_groups(
    stored_df: DataFrame, live_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return stale groups with their stored and live values. ``change`` is 'new', 'gone' or 'changed'."""
    joined_df = full_outer_join(
        keys, stored=stored_df, live=live_df.select(stored_df.columns)
    )
    value_columns = [column for column in stored_df.columns if column not in keys]
    return joined_df.where("NOT stored <=> live").selectExpr(
        *map(quoted, keys),
        "CASE WHEN stored IS NULL THEN 'new' WHEN live IS NULL THEN 'gone' ELSE 'changed' END AS change",
        *named(
            {
                f"{side}_{column}": f"{side}.{quoted(column)}"
                for side in ("stored", "live")
                for column in value_columns
            }
        ),
    )
