"""Data model for dashboard definitions. JSON keys match the attribute names of these classes."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from tallyhouse.functions.selections import Between, Selection
from tallyhouse.operators.aggregates import NamedExpressions


class DefinitionError(ValueError):
    """Raised when a dashboard definition is invalid or a request references something it does not define."""


@dataclass(frozen=True)
class Dataset:
    """A data source defined by a ``query`` with default ``parameters``, or by the name of a metric ``model``.

    Calculated fields are scoped to this dashboard and do not modify the query. Calculated dimensions are
    evaluated per row. Calculated measures are evaluated per group and referenced in widgets as ``MEASURE(name)``.
    """

    query: str | None = None
    model: str | None = None
    parameters: Mapping[str, Any] = field(default_factory=dict)
    calculated_dimensions: NamedExpressions = field(default_factory=dict)
    calculated_measures: NamedExpressions = field(default_factory=dict)


@dataclass(frozen=True)
class Filter:
    """A filter control set by viewers. ``fields`` maps each bound dataset to the expression to filter on."""

    name: str
    fields: Mapping[str, str]
    default: Selection = ()


@dataclass(frozen=True)
class Dropdown:
    """A parameter control. ``parameters`` maps each bound dataset to the name of the parameter to set.

    ``choices`` is a list of values, or the name of a dataset whose first column provides them.
    """

    name: str
    parameters: Mapping[str, str]
    choices: str | Sequence[Any]
    default: Any


@dataclass(frozen=True)
class Widget:
    """A widget that shows ``measures`` grouped by ``dimensions``, or raw dataset rows if ``aggregated`` is false.

    Three types are special: 'text' has no data, 'options' lists a field's values ignoring all filters, and
    'pie' adds its first measure's share of the total. ``filters`` and ``parameters`` are fixed by the author.
    Expressions can use ``${name}`` as a placeholder for a variable's selected field. ``formats`` convert result
    columns to display strings using the metric model format styles, once per group rather than per row.
    """

    name: str
    type: str
    dataset: str | None = None
    dimensions: NamedExpressions = field(default_factory=dict)
    measures: NamedExpressions = field(default_factory=dict)
    aggregated: bool = True
    filters: Mapping[str, Selection] = field(default_factory=dict)
    parameters: Mapping[str, Any] = field(default_factory=dict)
    sort: Mapping[str, str] = field(default_factory=dict)
    formats: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    text: str | None = None


@dataclass(frozen=True)
class Page:
    """A dashboard page with its widgets and page-level filters."""

    name: str
    widgets: Sequence[Widget]
    filters: Sequence[Filter] = ()

    def widget(self, name: str) -> Widget:
        """Look up a widget on this page by name."""
        return _find_by_name(self.widgets, name, f"widget on page {self.name!r}")


@dataclass(frozen=True)
class Dashboard:
    """A dashboard definition made up of datasets and pages.

    ``filters`` and ``dropdowns`` apply to all pages. Each variable lists its allowed fields; the first is the default.
    """

    datasets: Mapping[str, Dataset]
    pages: Sequence[Page]
    filters: Sequence[Filter] = ()
    variables: Mapping[str, Sequence[str]] = field(default_factory=dict)
    dropdowns: Sequence[Dropdown] = ()

    def __post_init__(self) -> None:
        _require_unique_names(self.pages, "page")
        _require_unique_names([*self.controls, *self.dropdowns], "filter or dropdown")
        for name, dataset in self.datasets.items():
            if (dataset.query is None) == (dataset.model is None):
                raise DefinitionError(
                    f"dataset {name!r} needs either a query or a model"
                )
        references = [
            (f"filter {control.name!r}", dataset)
            for control in self.controls
            for dataset in control.fields
        ]
        for page in self.pages:
            _require_unique_names(page.widgets, "widget")
            references += [
                (f"widget {widget.name!r}", widget.dataset)
                for widget in page.widgets
                if widget.type != "text"
            ]
        for dropdown in self.dropdowns:
            choice_datasets = (
                [dropdown.choices] if isinstance(dropdown.choices, str) else []
            )
            references += [
                (f"dropdown {dropdown.name!r}", dataset)
                for dataset in (*dropdown.parameters, *choice_datasets)
            ]
        for component, dataset in references:
            if dataset not in self.datasets:
                raise DefinitionError(
                    f"{component} uses the undefined dataset {dataset!r}"
                )

    @classmethod
    def from_json(cls, text: str) -> "Dashboard":
        """Parse and validate a JSON dashboard definition."""
        entry = json.loads(text)
        try:
            datasets = {
                name: _parse_dataset(dataset)
                for name, dataset in entry["datasets"].items()
            }
            pages = [_parse_page(page) for page in entry["pages"]]
            dropdowns = [
                Dropdown(**dropdown) for dropdown in entry.get("dropdowns", [])
            ]
            controls = {"filters": _parse_filters(entry), "dropdowns": dropdowns}
            return cls(**entry | {"datasets": datasets, "pages": pages} | controls)
        except (KeyError, TypeError) as error:
            raise DefinitionError(f"an entry is missing or unknown: {error}") from error

    @property
    def controls(self) -> list[Filter]:
        """All global and page-level filters."""
        return [
            *self.filters,
            *(control for page in self.pages for control in page.filters),
        ]

    def without(self, widget_type: str) -> "Dashboard":
        """Return a copy of the dashboard with all widgets of the given type removed."""
        pages = [
            replace(
                page,
                widgets=[
                    widget for widget in page.widgets if widget.type != widget_type
                ],
            )
            for page in self.pages
        ]
        return replace(self, pages=pages)

    def page(self, name: str) -> Page:
        """Look up a page by name."""
        return _find_by_name(self.pages, name, "page")


def _parse_dataset(entry: dict[str, Any]) -> Dataset:
    # JSON has no multi-line strings, so a long query may be given as a list of lines.
    query = entry.get("query")
    return Dataset(
        **entry | {"query": "\n".join(query) if isinstance(query, list) else query}
    )


def _parse_page(entry: dict[str, Any]) -> Page:
    return Page(
        **entry
        | {
            "widgets": [_parse_widget(widget) for widget in entry["widgets"]],
            "filters": _parse_filters(entry),
        }
    )


def _parse_widget(entry: dict[str, Any]) -> Widget:
    filters = {
        expr: _parse_selection(values)
        for expr, values in entry.get("filters", {}).items()
    }
    return Widget(**entry | {"filters": filters})


def _parse_filters(parent: dict[str, Any]) -> list[Filter]:
    return [
        Filter(**entry | {"default": _parse_selection(entry.get("default", []))})
        for entry in parent.get("filters", [])
    ]


def _parse_selection(entry: list[Any] | dict[str, Any]) -> Selection:
    return Between(**entry) if isinstance(entry, dict) else entry


def _find_by_name(items: Iterable[Any], name: str, kind: str) -> Any:
    for item in items:
        if item.name == name:
            return item
    raise DefinitionError(f"there is no {kind} named {name!r}")


def _require_unique_names(items: Iterable[Any], kind: str) -> None:
    names = [item.name for item in items]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise DefinitionError(f"more than one {kind} is named {', '.join(duplicates)}")
