"""Comparison of old and new snapshots, and the steps shared by all audits.

An audit runs in two passes. The first aggregates each disclosure to two counts and a sum of row
hashes before the shuffle. The second fetches wide rows only for removed or changed disclosures,
and cell-level diffs are computed on those rows alone.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    col,
    concat,
    expr,
    lit,
    sort_array,
    when,
)

from snapwatch.functions.aggregates import nulls_last_struct
from snapwatch.functions.hashing import (
    is_zero_hash_sum,
    hash_expressions,
    hash_sum,
    row_hash,
)
from snapwatch.functions.text import literal, quoted, string_array
from snapwatch.operators.series import (
    SnapshotSeries,
    data_columns,
    date_literal,
    with_row_hash,
    filter_keyed_rows,
)
from snapwatch.operators.skew import LookupTable, lookup
from snapwatch.schema import ATTEMPT_KEY, CARRIED_COLUMNS, DISCLOSURE_KEY, ROW_KEY
from snapwatch.session import checkpoint

_OTHER_CELLS = "transform(others, name -> other_cells[name])"


def count_by_side() -> tuple[Column, Column]:
    """Return the aggregates `n_old` and `n_new`, which count a comparison's rows per side."""
    return expr("count_if(NOT is_new) AS n_old"), expr("count_if(is_new) AS n_new")


def sum_by_side() -> tuple[Column, Column]:
    """Return the aggregates `n_old` and `n_new` for pre-aggregated rows."""
    return expr("sum(n_old) AS n_old"), expr("sum(n_new) AS n_new")


def hash_balance() -> Column:
    """Return the aggregate `balance`: the sum of new row hashes minus the sum of old ones."""
    return hash_sum("row_hash", weight="if(is_new, 1, -1)").alias("balance")


def presence_side() -> Column:
    """Return `left_only` (old), `right_only` (new) or `both`, based on `n_old` and `n_new`."""
    return expr(
        "CASE 0 WHEN n_new THEN 'left_only' WHEN n_old THEN 'right_only' ELSE 'both' END"
    )


def is_one_sided() -> Column:
    """Return whether a record is missing from one side, based on `n_old` and `n_new`."""
    return expr("n_old = 0 OR n_new = 0")


def disclosure_status() -> Column:
    """Derive a disclosure's change status from `n_old`, `n_new` and `balance`."""
    return (
        when(expr("n_new = 0"), "removed")
        .when(expr("n_old = 0"), "added")
        .when(is_zero_hash_sum("balance"), "unchanged")
        .otherwise("changed")
    )


@dataclass(frozen=True)
class Comparison:
    """One or more pairs of old and new snapshots, all compared in the same Spark jobs.

    `rows` holds both sides, flagged by `is_new`. `columns` are compared with null-safe equality,
    and `row_hash` is their hash. `scope` names the columns that identify a pair and are propagated
    to results. `label` is an expression over those columns, used as the `new_date` of events.
    """

    rows: DataFrame
    columns: tuple[str, ...]
    label: Column
    scope: tuple[str, ...] = ()
    with_siblings: bool = False
    _results: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @classmethod
    def between(
        cls, old: DataFrame, new: DataFrame, label: str | None = None
    ) -> "Comparison":
        """Compare two snapshots on their common data columns."""
        columns = tuple(name for name in data_columns(new) if name in old.columns)
        rows = old.withColumn("is_new", lit(False)).unionByName(
            new.withColumn("is_new", lit(True)), allowMissingColumns=True
        )
        missing = {*CARRIED_COLUMNS, "raw_filename"} - set(rows.columns)
        added = {
            **dict.fromkeys(missing, lit(None).cast("string")),
            "row_hash": row_hash(columns),
        }
        return cls(rows.withColumns(added), columns, lit(label).cast("string"))

    @classmethod
    def latest(cls, series: SnapshotSeries) -> "Comparison":
        """Compare the two latest snapshots of a series, using the later date as the label."""
        new_date = date_literal(series.latest)
        pair_rows = series.only(series.dates[-2:]).rows
        rows = with_row_hash(pair_rows).withColumn(
            "is_new", col("snapshot_date") == new_date
        )
        return cls(rows, data_columns(pair_rows), new_date.cast("string"))

    @classmethod
    def consecutive(cls, series: SnapshotSeries) -> "Comparison":
        """Compare all consecutive snapshots in one scan, scoped by the later `snapshot_date`."""
        first_date = date_literal(min(series.dates, default=None))
        rows = series.in_pairs(with_row_hash(series.rows)).filter(
            col("snapshot_date") > first_date
        )
        label = col("snapshot_date").cast("string")
        return cls(rows, data_columns(series.rows), label, ("snapshot_date",))

    @classmethod
    def of_deliveries(
        cls, records: DataFrame, pairs: DataFrame, all_columns: bool = False
    ) -> "Comparison":
        """Compare pairs of unpacked deliveries, each pair on its common columns.

        `pairs` has the later delivery's key and `columns`, and the earlier one's `previous_date`,
        `previous_attempt` and `previous_columns`. The scope is the later delivery's key plus
        `uncompared`, the array of known columns excluded for that pair. With `all_columns` it also
        includes `others`, the common names in the records' `other_cells`. These are stored as data
        rather than in the schema, so each feed can have its own columns.
        """
        columns = data_columns(records.drop("other_cells"))
        scope = (*ATTEMPT_KEY, "uncompared", *(["others"] if all_columns else []))
        sides = cls.delivery_scopes(pairs, columns).selectExpr(
            *scope,
            "stack(2, false, previous_date, previous_attempt, true, arrival_date, attempt)"
            " AS (is_new, own_date, own_attempt)",
        )
        renames = {"arrival_date": "own_date", "attempt": "own_attempt"}
        rows = lookup(
            records.withColumnsRenamed(renames),
            sides,
            ["feed", *renames.values()],
            rescan=True,
        )
        extra_exprs = [f"to_json({_OTHER_CELLS})"] if all_columns else []
        rows = rows.withColumn(
            "row_hash",
            hash_expressions([*_compared_cells(columns, scope), *extra_exprs]),
        )
        return cls(rows, columns, col("arrival_date").cast("string"), scope)

    @staticmethod
    def delivery_scopes(pairs: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add the scope columns `uncompared` and `others`, used by `of_deliveries`, to `pairs`."""
        shared = array_intersect("columns", "previous_columns")
        others = array_except(shared, string_array([*columns, "raw_filename"]))
        uncompared = array_except(string_array(columns), shared)
        return pairs.withColumns(
            {"uncompared": uncompared, "others": sort_array(others)}
        )

    def for_report(self) -> "Comparison":
        """Return a copy whose second pass also fetches the rows needed for report counts."""
        return replace(self, with_siblings=True)

    @property
    def well_key(self) -> list[str]:
        return [*self.scope, "api_number"]

    @property
    def disclosure_key(self) -> list[str]:
        return [*self.scope, *DISCLOSURE_KEY]

    @property
    def row_key(self) -> list[str]:
        return [*self.scope, *ROW_KEY]

    @property
    def fields(self) -> list[str]:
        """The columns that can be reported as changed: all except the join key `ingredient_key`."""
        return [name for name in self.columns if name != "ingredient_key"]

    def cell_names(self) -> Column:
        """Return the array of names for a row's `cells`: the `fields`, then any `others`."""
        names = string_array(self.fields)
        return concat(names, "others") if "others" in self.scope else names

    def compared_fields(self) -> Column:
        """Return the array of `cell_names` that are compared for a row's snapshot pair."""
        names = self.cell_names()
        return (
            array_except(names, "uncompared") if "uncompared" in self.scope else names
        )

    def disclosures(
        self, *aggregates: Column, content: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per disclosure with `n_old`, `n_new`, `status` and the given `aggregates`.

        `status` is `added`, `removed`, `changed` or `unchanged`; rows are compared as a multiset.
        If `content` names columns, a digest of only those is added as `content`. Catalyst prunes
        the hashing and its input columns when neither is used.
        """
        rows = filter_keyed_rows(self.rows)
        if content:
            rows = rows.withColumn(
                "content_hash", hash_expressions(_compared_cells(content, self.scope))
            )
            aggregates = (*aggregates, hash_sum("content_hash").alias("content"))
        return (
            rows.groupBy(*self.disclosure_key)
            .agg(*count_by_side(), hash_balance(), *aggregates)
            .withColumn("status", disclosure_status())
            .drop("balance")
        )

    @cached_property
    def touched_rows(self) -> DataFrame:
        """The distinct rows of removed and changed disclosures, computed once.

        Each has its row key, its disclosure's `status`, the array `cells`, the counts `n_old` and
        `n_new`, and the columns carried into events. `with_siblings` adds the unchanged disclosures
        of wells that have a changed one, with only a hash in `cells`.
        """
        cells = f"array({', '.join(_compared_cells(self.fields, self.scope))})"
        if "others" in self.scope:
            cells = f"concat({cells}, {_OTHER_CELLS})"
        if self.with_siblings:
            cells = f"if(status = 'unchanged', array(string(row_hash)), {cells})"
        # Equal rows can differ in a carried column only if their pair does not compare it. Edits
        # then take all carried values from one row, while removals take each column's minimum.
        min_exprs = (f"min({name}) AS first_{name}" for name in CARRIED_COLUMNS)
        carried_exprs = (
            f"if(status = 'removed', first_{n}, carried.{n}) AS {n}"
            for n in CARRIED_COLUMNS
        )
        return checkpoint(
            lookup(
                filter_keyed_rows(self.rows),
                self._touched(),
                self.disclosure_key,
                rescan=True,
            )
            .groupBy(*self.row_key, "status", expr(f"{cells} AS cells"))
            .agg(
                *count_by_side(),
                F.min(nulls_last_struct(*CARRIED_COLUMNS)).alias("carried"),
                *map(expr, min_exprs),
            )
            .selectExpr(
                *self.row_key, "status", "cells", "n_old", "n_new", *carried_exprs
            )
        )

    def _touched(self) -> DataFrame:
        statuses = self.disclosures().select(*self.disclosure_key, "status")
        if not self.with_siblings:
            return statuses.filter("status IN ('removed', 'changed')")
        statuses = checkpoint(statuses.filter("status <> 'added'"))
        changed_wells = (
            statuses.filter("status = 'changed'").select(*self.well_key).distinct()
        )
        unchanged = statuses.filter("status = 'unchanged'")
        siblings = lookup(
            unchanged, changed_wells, self.well_key, "left_semi", rescan=True
        )
        return statuses.filter("status <> 'unchanged'").unionByName(siblings)

    def changed_rows(self) -> DataFrame:
        """Return the `touched_rows` of changed disclosures, which are present on both sides."""
        return self.touched_rows.filter("status = 'changed'")

    def unmatched_rows(self) -> DataFrame:
        """Return the `changed_rows` that have no identical row on the other side."""
        return self.changed_rows().filter(is_one_sided())

    @cached_property
    def affected_wells(self) -> LookupTable:
        """The wells that have unmatched rows, computed once."""
        return LookupTable(
            self.unmatched_rows().select(*self.well_key).distinct(), self.well_key
        )

    def reused(self, step: Callable[["Comparison"], DataFrame]) -> DataFrame:
        """Return the result of a `step` shared by events, the report or the per-column counts.

        An all-columns audit produces all three, so it checkpoints and memoizes the result.
        """
        if "others" not in self.scope:
            return step(self)
        if step not in self._results:
            self._results[step] = checkpoint(step(self))
        return self._results[step]


def _compared_cells(columns: Sequence[str], scope: Sequence[str]) -> list[str]:
    """Build SQL that casts each column to string, or to null if the row's pair excludes it."""
    cells = {name: f"string({quoted(name)})" for name in columns}
    if "uncompared" not in scope:
        return list(cells.values())
    return [
        f"if(array_contains(uncompared, {literal(n)}), NULL, {c})"
        for n, c in cells.items()
    ]
