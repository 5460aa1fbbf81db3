"""Widget data precomputed per audience, so that opening a dashboard does not scan the fact tables."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial
from typing import Any
from urllib.parse import quote

from pyspark.sql.types import StructType

from tallyhouse.dashboards.definition import Dashboard
from tallyhouse.dashboards.state import ViewerState
from tallyhouse.dashboards.widgets import Sources, WidgetData, evaluate_dashboard
from tallyhouse.plans.checkpoints import checkpoint_to_parquet
from tallyhouse.session import run_concurrently
from tallyhouse.sources.delimited import write_delimited
from tallyhouse.sources.versions import VersionedFolder


def refresh_snapshot(
    folder: VersionedFolder,
    dashboard: Dashboard,
    sources: Sources,
    audiences: Mapping[str, ViewerState],
) -> None:
    """Write each widget's data for each audience's fixed selections, as Parquet and as a CSV attachment.

    Option lists are skipped because the filters are fixed. Viewers see the previous snapshot until the new one
    is published.
    """
    staging_dir = folder.new_folder()

    def write_widget(data: WidgetData) -> dict[str, Any]:
        partition_values = {
            "audience": data.viewer,
            "page": data.page,
            "widget": data.widget,
        }
        path = "/".join(
            [
                staging_dir,
                *(
                    f"{key}={quote(value, safe='')}"
                    for key, value in partition_values.items()
                ),
            ]
        )
        persisted = replace(
            data, rows=checkpoint_to_parquet(data.rows, folder.location(f"{path}/rows"))
        )
        write_delimited(persisted.in_order(), folder.location(f"{path}/attachment"))
        metadata = {
            "dimensions": data.dimensions,
            "sort": dict(data.sort),
            "schema": data.rows.schema.jsonValue(),
        }
        return partition_values | metadata | {"path": path}

    results = evaluate_dashboard(
        folder.spark, dashboard.without("options"), sources, audiences
    )
    folder.publish(
        [staging_dir],
        {
            "widgets": run_concurrently(
                folder.spark, *(partial(write_widget, data) for data in results)
            )
        },
    )


def read_snapshot(folder: VersionedFolder, audience: str) -> list[WidgetData]:
    """Read the precomputed widget data for an audience."""

    def read_widget(entry: Mapping[str, Any]) -> WidgetData:
        reader = folder.spark.read.schema(StructType.fromJson(entry["schema"]))
        df = reader.parquet(folder.location(f"{entry['path']}/rows"))
        return WidgetData(
            audience,
            entry["page"],
            entry["widget"],
            entry["dimensions"],
            df,
            entry["sort"],
        )

    return [read_widget(entry) for entry in _read_audience_entries(folder, audience)]


def get_attachment_paths(
    folder: VersionedFolder, audience: str
) -> dict[tuple[str, str], str]:
    """Return an audience's CSV attachment directories, keyed by page and widget."""
    return {
        (entry["page"], entry["widget"]): folder.location(f"{entry['path']}/attachment")
        for entry in _read_audience_entries(folder, audience)
    }


def _read_audience_entries(
    folder: VersionedFolder, audience: str
) -> list[dict[str, Any]]:
    entries = [
        entry
        for entry in folder.properties.get("widgets", [])
        if entry["audience"] == audience
    ]
    if not entries:
        raise LookupError(
            f"{folder.root} holds no snapshot for the audience {audience!r}"
        )
    return entries
