"""Metric model terms (fields, measures and filters) and name resolution."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any


class TermResolutionError(ValueError):
    """Raised when a name is unknown or ambiguous in the model."""


@dataclass(frozen=True)
class Term:
    """A field, measure or filter: a named Spark SQL expression with an optional display name and synonyms."""

    name: str
    expr: str
    display_name: str | None = None
    synonyms: Sequence[str] = ()
    comment: str | None = None
    format: Mapping[str, Any] | None = None


@dataclass(frozen=True)
class Formula:
    """An ad hoc expression used in place of a term. It references fields in backticks, e.g. ``year(`Order Date`)``."""

    text: str


def resolve(name: str, terms: Sequence[Term], kind: str) -> Term:
    """Resolve a term case-insensitively by name, then display name, then synonym."""
    normalized = name.strip().casefold()
    for get_aliases in (
        lambda term: [term.name],
        lambda term: [term.display_name],
        lambda term: term.synonyms,
    ):
        matches = [
            term
            for term in terms
            if any(
                alias and alias.casefold() == normalized for alias in get_aliases(term)
            )
        ]
        if len(matches) > 1:
            raise TermResolutionError(
                f"{name!r} is ambiguous: it may mean {' or '.join(term.name for term in matches)}"
            )
        if matches:
            return matches[0]
    raise TermResolutionError(
        f"unknown {kind} {name!r}; the model has {', '.join(term.name for term in terms) or 'none'}"
    )
