"""A change history that supports late and out-of-order deliveries.

A late delivery falls between two that were already audited against each other. That audit is
replaced by two new ones, which withdraws some events and adds others. No other audit is recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit
from pyspark.sql.types import ArrayType, StringType

from snapwatch.operators.deliveries import readable_pairs
from snapwatch.operators.events import change_events
from snapwatch.operators.skew import LookupTable
from snapwatch.plans.intake import RecordTable, next_run_label, filter_unlisted
from snapwatch.schema import ATTEMPT_SCHEMA, FEED_HISTORY_SCHEMA, schema_of
from snapwatch.session import checkpoint
from snapwatch.sources.archives import READABLE, inspect_archives
from snapwatch.sources.store import StoredTable

_SEEN_ARCHIVES_SCHEMA = schema_of(
    *ATTEMPT_SCHEMA, "condition", ("columns", ArrayType(StringType()))
)
_AUDIT_KEY = ["feed", "new_date"]


class RestatedHistory:
    """Change events between each feed's consecutive readable archives, with no size check.

    `restatements` logs every event that a run has `added` to or `withdrawn` from `history`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._seen = StoredTable(spark, f"{path}/seen", _SEEN_ARCHIVES_SCHEMA)
        self._records = RecordTable(spark, f"{path}/records")
        self.history = StoredTable(spark, f"{path}/history", FEED_HISTORY_SCHEMA)
        self.restatements = StoredTable(
            spark, f"{path}/restatements", schema_of(*FEED_HISTORY_SCHEMA, "action")
        )

    def work_in(self, archives: DataFrame) -> DataFrame:
        """Merge unprocessed archives into the history and return the resulting restatements.

        Any interrupted run is completed first, and its restatements are included in the result.
        """
        pending = filter_unlisted(archives, self._seen.read())
        if not pending.isEmpty():
            self._seen.append(inspect_archives(pending), next_run_label(self._seen))
        applied_runs = self.history.labels()
        pending_runs = [run for run in self._seen.labels() if run not in applied_runs]
        for run in pending_runs:
            self._restate(archives, run)
        editions = [
            edition
            for edition in self.restatements.finished()
            if edition.label in pending_runs
        ]
        return self.restatements.read_editions(editions)

    def _restate(self, archives: DataFrame, run: str) -> None:
        existing = self._seen.read(before=run)
        incoming = self._seen.read_label(run)
        self._records.unpack(
            archives, incoming.filter(col("condition") == READABLE), run
        )

        pairs = readable_pairs(existing.union(incoming))
        pairs = checkpoint(
            pairs.withColumn("new_date", col("arrival_date").cast("string"))
        )
        old_pairs = readable_pairs(existing)
        new_pairs = pairs.join(old_pairs, old_pairs.columns, "left_anti")
        affected_audits = LookupTable(
            new_pairs.select(*_AUDIT_KEY).distinct(), _AUDIT_KEY
        )
        comparison = self._records.comparison(
            affected_audits.join(pairs, "left_semi", rescan=True)
        )
        events = checkpoint(
            change_events(comparison).select(*FEED_HISTORY_SCHEMA.names)
        )

        history = self.history.read()
        stale_events = affected_audits.join(history, "left_semi", rescan=True)
        self.restatements.append(_diff_events(stale_events, events), run)
        if stale_events.isEmpty():
            self.history.append(events, run)
        else:
            unaffected_events = affected_audits.join(history, "left_anti", rescan=True)
            self.history.replace(unaffected_events.unionByName(events), run)


def _diff_events(before: DataFrame, after: DataFrame) -> DataFrame:
    return (
        before.withColumn("action", lit("withdrawn"))
        .unionByName(after.withColumn("action", lit("added")))
        .groupBy(*FEED_HISTORY_SCHEMA.names)
        .agg(expr("if(min(action) = max(action), min(action), NULL) AS action"))
        .filter(isnotnull("action"))
    )
