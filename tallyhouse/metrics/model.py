"""Metric model: a source, its lookup joins, and the fields and measures defined over them.

A model has no fixed grain. Each query aggregates from the source rows, so ratios, averages and distinct counts
are correct at any grain. Expressions are Spark SQL and are passed through unchanged, except for two shorthands:
a field name in backticks expands to that field's expression, and ``MEASURE(name)`` to that measure's.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.discovery.relationships import Relationship, check_relationships
from tallyhouse.functions.selections import Selection, all_of, build_selection_predicate
from tallyhouse.functions.text import quoted
from tallyhouse.metrics.formats import formatted
from tallyhouse.metrics.subtotals import Subtotals, split_measures
from tallyhouse.metrics.terms import Formula, Term, TermResolutionError, resolve
from tallyhouse.operators.aggregates import summarize_at_grains, named, summarize
from tallyhouse.operators.joins import INTEGER_TYPES, Lookup, find_hot_keys, star_join
from tallyhouse.plans.checkpoints import checkpoint_to_parquet
from tallyhouse.plans.sizes import (
    fits_broadcast,
    fits_hash_join,
    get_shuffle_partitions,
)

# Terms to select: a list uses the term names as column names, a mapping gives column name -> term.
TermSelection = Sequence[str | Formula] | Mapping[str, str | Formula]
FieldFilters = Mapping[str | Formula, Selection]
# Pairs of (expanded formula, row predicate on that formula).
Conditions = Sequence[tuple[str, Column]]

# Values of these types compare equal only when identical, so grouping by them is lossless.
_PLAIN_TYPES = {*INTEGER_TYPES, "string", "date", "boolean"}

_SHORTHAND_PATTERN = re.compile(
    r"""  '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | \.`[^`]+` | `[^`]+`(?=\.)
        | \b(?:MEASURE|AGG)\s*\(\s*(?P<measure>`[^`]+`|[^`()]+?)\s*\)
        | `(?P<field>[^`]+)`""",
    re.VERBOSE | re.IGNORECASE,
)


@dataclass(frozen=True, eq=False)
class Join:
    """A many-to-one lookup. Expressions use ``<name>.<column>`` for its columns, ``source.<column>`` for the source's.

    Unless ``salted`` is false, an equi-join on a source column salts that column's hot keys.
    """

    name: str
    rows: DataFrame
    on: str
    salted: bool = True

    @property
    def equality(self) -> tuple[str, str] | None:
        """The foreign key (e.g. ``source.product_id``) and lookup column of a single-column equi-join, else None."""
        if match := re.fullmatch(r"\s*(\w+\.\w+)\s*=\s*(\w+\.\w+)\s*", self.on):
            for lookup_key, foreign_key in (match.groups(), reversed(match.groups())):
                qualifier, column = lookup_key.split(".")
                if qualifier.lower() == self.name.lower():
                    return foreign_key, column
        return None

    def columns_in(self, formulas: Iterable[str]) -> list[str]:
        """Return the lookup columns referenced by the formulas."""
        pattern = re.compile(
            rf"\b{re.escape(self.name)}`?\s*\.\s*(\w+|`[^`]+`)", re.IGNORECASE
        )
        referenced_columns = {
            name.strip("`").lower()
            for formula in formulas
            for name in pattern.findall(formula)
        }
        return [
            column
            for column in self.rows.columns
            if column.lower() in referenced_columns
        ]

    def packed(self, formulas: Iterable[str]) -> str:
        """Return a SQL expression that packs the referenced columns into a struct named after the lookup."""
        return f"struct({', '.join(map(quoted, self.columns_in(formulas)))}) AS {quoted(self.name)}"

    def in_place(
        self, partition_key: str, num_partitions: int, formulas: Iterable[str]
    ) -> "Join":
        """Adapt the join to a source that is evenly partitioned by ``partition_key``.

        A large lookup on that key then joins without reshuffling the source.
        """
        if not self.equality or self.equality[0] != f"source.{partition_key}":
            return self
        projected_df = self.rows.selectExpr(self.packed([*formulas, self.on]))
        if fits_broadcast(projected_df):
            return self
        lookup_df = (
            self.rows.hint("shuffle_hash")
            if fits_hash_join(projected_df, num_partitions)
            else self.rows
        )
        return replace(self, rows=lookup_df, salted=False)


@dataclass(frozen=True, eq=False)
class MetricModel:
    """Fields, measures and filters defined over a source and its lookups.

    ``row_key`` lists the columns that identify source rows and is used to salt hot keys. If it is omitted, the
    salt comes from the source's first hashable column and those the query already reads.
    """

    source: DataFrame
    fields: Sequence[Term] = ()
    measures: Sequence[Term] = ()
    filters: Sequence[Term] = ()
    joins: Sequence[Join] = ()
    row_key: Sequence[str] = ()
    defaults: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for terms in (self.fields, self.measures, self.filters, self.joins):
            names = [term.name.casefold() for term in terms]
            if duplicates := sorted({name for name in names if names.count(name) > 1}):
                raise TermResolutionError(
                    f"defined more than once: {', '.join(duplicates)}"
                )

    @classmethod
    def from_table(cls, df: DataFrame) -> "MetricModel":
        """Create a model in which every column is a field. Add measures with ``extend``."""
        return cls(df, fields=[Term(column, quoted(column)) for column in df.columns])

    def extend(
        self,
        fields: Sequence[Term] = (),
        measures: Sequence[Term] = (),
        filters: Sequence[Term] = (),
    ) -> "MetricModel":
        """Return a copy of the model with additional terms. Existing terms cannot be redefined."""
        return replace(
            self,
            fields=(*self.fields, *fields),
            measures=(*self.measures, *measures),
            filters=(*self.filters, *filters),
        )

    def query(
        self,
        fields: TermSelection,
        measures: TermSelection,
        where: FieldFilters | None = None,
        filters: Sequence[str] = (),
        having: Column | str | None = None,
        labels: Mapping[str, str] | None = None,
        order_by: Sequence[Column | str] = (),
        limit: int | None = None,
    ) -> DataFrame:
        """Compute the measures grouped by the fields, or the grand total if there are no fields.

        ``where`` filters on any field, selected or not, and ``filters`` names filters defined in the model. Both
        apply before aggregation, ``having`` after it. ``labels`` maps new column names to result columns, which
        are rendered in their term's display format. ``order_by`` and ``limit`` apply to the result. A ``Formula``
        can be used in place of any field or measure name.
        """
        field_terms = self._chosen(fields, self.fields, "field")
        measure_terms = self._chosen(measures, self.measures, "measure")
        if not field_terms and not measure_terms:
            raise ValueError("choose at least one field or measure")
        group_exprs = self._formulas(field_terms)
        agg_exprs = self._formulas(measure_terms)
        filtered_df = self._filtered(
            [*group_exprs.values(), *agg_exprs.values()], where, filters
        )
        result_df = summarize(filtered_df, group_exprs, **agg_exprs)
        if having is not None:
            result_df = result_df.where(having)
        terms = field_terms | measure_terms
        label_exprs = {
            label: formatted(quoted(column), terms[column].format)
            for label, column in (labels or {}).items()
        }
        result_df = result_df.selectExpr("*", *named(label_exprs))
        result_df = result_df.orderBy(*order_by) if order_by else result_df
        return result_df if limit is None else result_df.limit(limit)

    def query_grains(
        self,
        grains: Mapping[str, TermSelection],
        measures: TermSelection,
        where: FieldFilters | None = None,
        filters: Sequence[str] = (),
    ) -> DataFrame:
        """Run ``query`` at several grains in one scan. ``grain`` labels each row; fields outside its grain are null.

        A distinct count would shuffle the rows once per grain. Where the measures allow it, the source is therefore
        pre-aggregated by the distinct-count key, and a single shuffle on that key serves its lookup and all grains.
        """
        agg_exprs = self._formulas(self._chosen(measures, self.measures, "measure"))
        keys = {
            grain: self._formulas(self._chosen(fields, self.fields, "field"))
            for grain, fields in grains.items()
        }
        group_exprs = [
            formula for formulas in keys.values() for formula in formulas.values()
        ]
        split = split_measures(agg_exprs) if len(keys) > 1 else None
        if split and (
            preagg_model := self._totalled(
                split, group_exprs, self._conditions(where, filters), len(keys)
            )
        ):
            return summarize_at_grains(
                preagg_model._filtered(group_exprs, None, ()), keys, split.measures
            )
        return summarize_at_grains(
            self._filtered([*group_exprs, *agg_exprs.values()], where, filters),
            keys,
            agg_exprs,
        )

    def validate(self) -> DataFrame:
        """Validate the equi-joins against the data. Duplicate lookup keys would inflate the measures."""
        relationships = {}
        for join in self.joins:
            if join.equality:
                foreign_key, column = join.equality
                relationships[join.name] = Relationship(
                    self.rows_for([foreign_key]), join.rows, {foreign_key: column}
                )
        if not relationships:
            raise ValueError("the model has no lookup on an equality to check")
        return check_relationships(relationships)

    def expand(self, expr: str, ancestors: Sequence[Term] = ()) -> str:
        """Expand the field and measure shorthands in an expression into plain Spark SQL."""

        def expand_shorthand(match: re.Match) -> str:
            if match["measure"]:
                term = resolve(match["measure"].strip("`"), self.measures, "measure")
                if term in ancestors:
                    raise TermResolutionError(
                        f"the measure {term.name!r} is defined by itself"
                    )
            else:
                # Inside a field's own definition, its name refers to the source column.
                name = (match["field"] or "").casefold()
                term = next(
                    (
                        f
                        for f in self.fields
                        if f.name.casefold() == name and f not in ancestors
                    ),
                    None,
                )
            return (
                f"({self.expand(term.expr, (*ancestors, term))})" if term else match[0]
            )

        return _SHORTHAND_PATTERN.sub(expand_shorthand, expr)

    def rows_for(
        self, formulas: Iterable[str], source_filter: Column | None = None
    ) -> DataFrame:
        """Join the source to only the lookups and columns referenced by the expanded formulas.

        Lookups are left joins, so selecting another field never changes a total. Each is added as a single
        struct column, so unqualified column names resolve to the source. ``source_filter`` applies before the
        joins, so it also reduces the input to hot key detection.
        """
        formulas = list(formulas)
        df = self.source.alias("source")
        salted_lookups = []
        condition_lookups = []
        if source_filter is not None:
            df = df.where(source_filter)
        # Iterate in reverse because a join condition may depend on an earlier lookup.
        for join in reversed(self.joins):
            if not join.columns_in(formulas):
                continue
            foreign_key, column = join.equality or ("", "")
            if join.salted and foreign_key.lower().startswith("source."):
                key = f"_{join.name}_key"
                df = df.withColumn(key, F.expr(foreign_key))
                salted_lookups.append(
                    Lookup(
                        join.rows.selectExpr(
                            f"{column} AS {key}", join.packed(formulas)
                        ),
                        key,
                    )
                )
            else:
                formulas.append(join.on)
                condition_lookups.insert(
                    0, (join.rows.selectExpr(join.packed(formulas)), join.on)
                )
        df = star_join(
            df, salted_lookups, self.row_key or self._telling_columns(formulas), "left"
        ).alias("source")
        for lookup_df, condition in condition_lookups:
            df = df.join(lookup_df, F.expr(condition), "left")
        return df

    def needs_lookup(self, formula: str) -> bool:
        """Return whether an expanded formula references a lookup column."""
        return any(join.columns_in([formula]) for join in self.joins)

    def _telling_columns(self, formulas: Iterable[str]) -> list[str]:
        """Return hashable source columns to salt by: the first (usually the ID) and those the formulas already read."""
        identifiers = _extract_identifiers(formulas)
        hashable_columns = [
            name
            for name, dtype in self.source.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        return [
            name
            for name in hashable_columns
            if name == hashable_columns[0] or name.lower() in identifiers
        ]

    def _formulas(self, terms: Mapping[str, Term]) -> dict[str, str]:
        return {
            column: self.expand(term.expr, [term]) for column, term in terms.items()
        }

    def _totalled(
        self,
        split: Subtotals,
        group_exprs: Sequence[str],
        conditions: Conditions,
        num_grains: int,
    ) -> "MetricModel | None":
        """Return a model over the filtered, pre-aggregated source, keeping the columns that ``group_exprs`` need.

        Return None if pre-aggregation could change the result, e.g. when measures or conditions need a lookup, or
        the partial sums are not integers.
        """
        formulas = [*split.parts.values(), *(formula for formula, _ in conditions)]
        if split.key not in self.source.columns or any(
            map(self.needs_lookup, formulas)
        ):
            return None
        required_exprs = [split.key, *group_exprs]
        for join in reversed(self.joins):
            if join.columns_in(required_exprs):
                required_exprs.append(join.on)
        columns = [
            name
            for name in self.source.columns
            if name.lower() in _extract_identifiers(required_exprs)
        ]
        if not {dict(self.source.dtypes)[name] for name in columns} <= _PLAIN_TYPES:
            return None
        filtered_df = self.source.alias("source").where(
            all_of(condition for _, condition in conditions)
        )
        subtotals_df = summarize(filtered_df, columns, **split.parts)
        if any(
            dtype != "bigint"
            for name, dtype in subtotals_df.dtypes
            if name in split.parts
        ):
            return None
        subtotals_df = checkpoint_to_parquet(subtotals_df)
        if not find_hot_keys(subtotals_df, [split.key]).isEmpty():
            return replace(self, source=subtotals_df, row_key=columns)
        # Each task aggregates its rows once per grain, so scale the partition count by the number of grains.
        num_partitions = num_grains * get_shuffle_partitions(subtotals_df)
        joins = [
            join.in_place(split.key, num_partitions, required_exprs)
            for join in self.joins
        ]
        return replace(
            self,
            source=subtotals_df.repartition(num_partitions, split.key),
            joins=joins,
            row_key=columns,
        )

    def _conditions(
        self, where: FieldFilters | None, filters: Sequence[str]
    ) -> Conditions:
        where = where or {}
        field_exprs = self._formulas(
            {ref: self._term(ref, self.fields, "field") for ref in where}
        )
        conditions = [
            (expr, build_selection_predicate(expr, where[ref]))
            for ref, expr in field_exprs.items()
        ]
        filter_exprs = self._formulas(
            self._chosen(filters, self.filters, "filter")
        ).values()
        return conditions + [(expr, F.expr(expr)) for expr in filter_exprs]

    def _filtered(
        self,
        formulas: Sequence[str],
        where: FieldFilters | None,
        filters: Sequence[str],
    ) -> DataFrame:
        conditions = self._conditions(where, filters)
        pre_join = all_of(
            condition
            for formula, condition in conditions
            if not self.needs_lookup(formula)
        )
        post_join = all_of(
            condition for formula, condition in conditions if self.needs_lookup(formula)
        )
        return self.rows_for(
            [*formulas, *(formula for formula, _ in conditions)], pre_join
        ).where(post_join)

    def _chosen(
        self, selection: TermSelection, terms: Sequence[Term], kind: str
    ) -> dict[str, Term]:
        if isinstance(selection, Mapping):
            return {
                column: self._term(ref, terms, kind)
                for column, ref in selection.items()
            }
        return {
            term.name: term
            for term in (self._term(ref, terms, kind) for ref in selection)
        }

    def _term(self, ref: str | Formula, terms: Sequence[Term], kind: str) -> Term:
        if not isinstance(ref, Formula):
            return resolve(ref, terms, kind)

        def canonicalize_field(match: re.Match) -> str:
            return (
                quoted(resolve(match["field"], self.fields, "field").name)
                if match["field"]
                else match[0]
            )

        return Term(ref.text, _SHORTHAND_PATTERN.sub(canonicalize_field, ref.text))


def _extract_identifiers(formulas: Iterable[str]) -> set[str]:
    return {
        token.strip("`")
        for formula in formulas
        for token in re.findall(r"`[^`]+`|\w+", formula.lower())
    }
