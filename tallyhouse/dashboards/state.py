"""Per-viewer selections and cross-filters, and the rules for applying them to widgets."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from tallyhouse.dashboards.definition import Dashboard, DefinitionError, Page, Widget
from tallyhouse.functions.selections import Selection
from tallyhouse.functions.text import quoted


@dataclass(frozen=True)
class Mark:
    """A bar, slice or point of a widget, identified by its dimension values. A value of None represents null."""

    page: str
    widget: str
    values: Mapping[str, Any]


@dataclass(frozen=True)
class ViewerState:
    """A viewer's selections, keyed by filter, parameter, variable or dropdown name. Omitted entries use defaults.

    ``click`` cross-filters the other widgets on the same page and dataset. ``carried`` holds, per target page,
    the drill-through values that have no matching filter on that page.
    """

    selections: Mapping[str, Selection] = field(default_factory=dict)
    parameters: Mapping[str, Any] = field(default_factory=dict)
    variables: Mapping[str, str] = field(default_factory=dict)
    click: Mark | None = None
    carried: Mapping[str, Mark] = field(default_factory=dict)
    dropdowns: Mapping[str, Any] = field(default_factory=dict)

    def check(self, dashboard: Dashboard) -> None:
        """Reject choices that the dashboard does not offer; ignoring one would show more than was asked for."""
        parameters = {
            name
            for dataset in dashboard.datasets.values()
            for name in dataset.parameters
        }
        parameters -= {
            name
            for dropdown in dashboard.dropdowns
            for name in dropdown.parameters.values()
        }
        unknown = [
            *(
                self.selections.keys()
                - {control.name for control in dashboard.controls}
            ),
            *(self.parameters.keys() - parameters),
            *(
                self.dropdowns.keys()
                - {dropdown.name for dropdown in dashboard.dropdowns}
            ),
            *(
                choice
                for name, choice in self.variables.items()
                if choice not in dashboard.variables.get(name, ())
            ),
        ]
        for mark in filter(None, [self.click, *self.carried.values()]):
            unknown += mark.values.keys() - _origin(dashboard, mark).dimensions.keys()
        if unknown:
            raise DefinitionError(
                f"the dashboard does not offer {', '.join(sorted(unknown))}"
            )

    def drilled(
        self, dashboard: Dashboard, mark: Mark, target_page: str
    ) -> "ViewerState":
        """Return the state after a drill-through, applying the mark's values to matching target page filters."""
        replace(self, click=mark).check(dashboard)
        source_widget = _origin(dashboard, mark)
        controls = {
            control.fields.get(source_widget.dataset): control.name
            for control in dashboard.page(target_page).filters
        }
        selections, unmatched = dict(self.selections), {}
        for dimension, value in mark.values.items():
            if control := controls.get(source_widget.dimensions[dimension]):
                selections[control] = [value]
            else:
                unmatched[dimension] = value
        return replace(
            self,
            selections=selections,
            carried={**self.carried, target_page: replace(mark, values=unmatched)},
        )

    def with_variables(self, dashboard: Dashboard, expr: str) -> str:
        """Replace each ``${variable}`` placeholder in an expression with the selected field."""

        def resolve_variable(match: re.Match) -> str:
            if match[1] not in dashboard.variables:
                raise DefinitionError(f"there is no variable named {match[1]!r}")
            return quoted(
                self.variables.get(match[1], dashboard.variables[match[1]][0])
            )

        return re.sub(r"\$\{(\w+)\}", resolve_variable, expr)

    def parameters_for(self, dashboard: Dashboard, widget: Widget) -> dict[str, Any]:
        """Resolve a widget's dataset parameters. Precedence: widget, then dropdown or viewer, then defaults."""
        defaults = dashboard.datasets[widget.dataset].parameters
        values = {
            name: self.parameters.get(name, default)
            for name, default in defaults.items()
        }
        for dropdown in dashboard.dropdowns:
            if widget.dataset in dropdown.parameters:
                values[dropdown.parameters[widget.dataset]] = self.dropdowns.get(
                    dropdown.name, dropdown.default
                )
        return values | widget.parameters

    def filters_for(
        self, dashboard: Dashboard, page: Page, widget: Widget
    ) -> list[tuple[str, Selection]]:
        """Return a widget's active filters as (expression, selection) pairs, to be combined with AND."""
        if widget.type == "options":
            return []
        filters = [
            (
                control.fields[widget.dataset],
                self.selections.get(control.name, control.default),
            )
            for control in (*dashboard.filters, *page.filters)
            if widget.dataset in control.fields
        ]
        filters += widget.filters.items()
        marks = [self.carried[page.name]] if page.name in self.carried else []
        if (
            self.click
            and self.click.page == page.name
            and self.click.widget != widget.name
        ):
            marks.append(self.click)
        for mark in marks:
            source_widget = _origin(dashboard, mark)
            if source_widget.dataset == widget.dataset:
                filters += [
                    (source_widget.dimensions[dimension], [value])
                    for dimension, value in mark.values.items()
                ]
        return [(expr, selection) for expr, selection in filters if selection]


def _origin(dashboard: Dashboard, mark: Mark) -> Widget:
    return dashboard.page(mark.page).widget(mark.widget)
