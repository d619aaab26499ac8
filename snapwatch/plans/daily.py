"""Daily multi-feed pipeline that turns landed archives into ledgers, audits and releases.

All pending feeds and dates are processed in the same few Spark jobs, without looping over either.
A run first writes its screening decisions to the manifest, then executes each step under the run
label, and writes its outcomes last. An interrupted run resumes from the stored decisions.
"""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    last,
    lit,
    max_by,
    when,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, LongType

from snapwatch.functions.aggregates import sum_or_zero
from snapwatch.functions.dates import SATURDAY
from snapwatch.operators.cells import column_changes
from snapwatch.operators.comparison import Comparison
from snapwatch.operators.curation import Curation, as_filed
from snapwatch.operators.deliveries import (
    SCREENED_SCHEMA,
    assign_archive_roles,
    is_accepted,
    screen,
)
from snapwatch.operators.events import change_events
from snapwatch.operators.ledger import to_ledger_rows, feed_backlogs, find_new_uploads
from snapwatch.operators.report import build_report_items
from snapwatch.operators.skew import LookupTable
from snapwatch.plans.audit import write_delivery_audits
from snapwatch.plans.intake import (
    ArchiveStore,
    Landing,
    Quarantine,
    RecordTable,
    next_run_label,
    filter_unlisted,
)
from snapwatch.plans.ledger import close_past_weeks
from snapwatch.plans.release import merge_releases, publish
from snapwatch.schema import (
    ATTEMPT_SCHEMA,
    ATTEMPT_KEY,
    DELIVERY_KEY,
    EDIT,
    FEED_HISTORY_SCHEMA,
    REMOVAL,
    UPLOAD_LEDGER_SCHEMA,
    schema_of,
)
from snapwatch.session import run_concurrently
from snapwatch.sources.archives import inspect_archives
from snapwatch.sources.store import UNLABELLED, EditionLog, StoredTable

_COUNT_COLUMNS = ("n_added", "n_removed", "n_edited")
_OUTCOMES_SCHEMA = schema_of(
    *ATTEMPT_SCHEMA,
    "status",
    ("retained", BooleanType()),
    *((name, LongType()) for name in _COUNT_COLUMNS),
)
_LEDGER_SCHEMA = schema_of("feed", *UPLOAD_LEDGER_SCHEMA, ATTEMPT_SCHEMA["attempt"])
_HISTORY_SCHEMA = schema_of(*FEED_HISTORY_SCHEMA, ATTEMPT_SCHEMA["attempt"])
_COLUMN_CHANGES_SCHEMA = schema_of(
    *ATTEMPT_SCHEMA,
    "column_name",
    SCREENED_SCHEMA["previous_date"],
    ("compared", BooleanType()),
    *(
        (name, LongType())
        for name in ("n_edited", "n_old_only", "n_new_only", "n_disclosures")
    ),
)
_RUNS_PER_COMPACTION = 30


class FeedStore:
    """Persistent pipeline state for all feeds, stored under `path`.

    `aliases` maps the feeds' CSV headers to column names. With `all_columns`, audits also compare
    unrecognized columns, and `column_changes` records change counts per column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        aliases: Mapping[str, str] | None = None,
        all_columns: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.aliases = aliases
        self.all_columns = all_columns
        self.manifest = StoredTable(spark, f"{path}/manifest", SCREENED_SCHEMA)
        self.records = RecordTable(spark, f"{path}/records")
        self.ledger = StoredTable(spark, f"{path}/ledger", _LEDGER_SCHEMA)
        self.weekly_reports = StoredTable(
            spark, f"{path}/weekly_reports", _LEDGER_SCHEMA
        )
        self.history = StoredTable(spark, f"{path}/history", _HISTORY_SCHEMA)
        self.column_changes = StoredTable(
            spark, f"{path}/column_changes", _COLUMN_CHANGES_SCHEMA
        )
        self.outcomes = StoredTable(spark, f"{path}/outcomes", _OUTCOMES_SCHEMA)
        self.audits = EditionLog(spark, f"{path}/audits")
        self.releases = EditionLog(spark, f"{path}/releases")
        self.shelf = ArchiveStore(spark, f"{path}/archives")
        self.quarantine = Quarantine(spark, f"{path}/quarantine")

    def screen(
        self, archives: DataFrame, run: str, order: Sequence[str], **retention
    ) -> None:
        """Inspect new archives and append each one's screening decision to the manifest."""
        keys = list(dict.fromkeys([*ATTEMPT_KEY, *order]))
        inspected = inspect_archives(archives, keys, aliases=self.aliases)
        self.manifest.append(
            screen(inspected, self.manifest.read(), order, **retention), run
        )

    def unpack_accepted(self, archives: DataFrame, run: str) -> None:
        """Store the rows of the run's accepted archives, all of which must be in `archives`."""
        accepted = self.manifest.read_label(run).filter(is_accepted())
        self.records.unpack(archives, accepted, run, self.aliases)

    def pairs(self, run: str) -> DataFrame:
        """Return the run's accepted archives that have a previous archive to audit against."""
        return self.manifest.read_label(run).filter(isnotnull("previous_date"))

    def comparison(self, run: str) -> Comparison:
        """Build the comparison for the run's `pairs`."""
        return self.records.comparison(self.pairs(run), self.all_columns)

    def unfinished_runs(self) -> list[str]:
        """Return the runs that have written screening decisions but no outcomes yet."""
        finished_runs = {*self.outcomes.labels(), UNLABELLED}
        return [run for run in self.manifest.labels() if run not in finished_runs]

    def backlogs(self) -> DataFrame:
        """Return new and unreported upload counts and the last report, per accepted archive."""
        return feed_backlogs(
            self.outcomes.read().filter(is_accepted()), self.ledger.read()
        )

    def compact(self) -> list[str]:
        """Compact the store to what later runs need, and return the paths that are safe to delete.

        For each feed, retains only the newest release and the unpacked rows of the last accepted
        delivery. Call this after a run has finished.
        """
        current_archives = assign_archive_roles(self.manifest.read()).filter(
            "role = 'current'"
        )
        tables = (
            self.manifest,
            self.ledger,
            self.history,
            self.column_changes,
            self.outcomes,
        )
        run_concurrently(
            self.spark,
            lambda: self.records.keep_only(current_archives),
            lambda: merge_releases(self.releases),
            *(table.compact for table in tables),
        )
        datasets = (*tables, self.records, self.releases, self.shelf.roles)
        return [path for dataset in datasets for path in dataset.reclaimable()]

    def compact_if_due(self) -> None:
        """Call `compact` once enough runs accumulate, to bound live data size and read cost."""
        if len(self.manifest.current()) > _RUNS_PER_COMPACTION:
            self.compact()


class _RunOptions(NamedTuple):
    audit: bool
    curate: Curation | None
    lookups: Mapping[str, DataFrame]


def daily_cycle(
    archives: DataFrame,
    store: FeedStore,
    weekdays: Collection[int] = (SATURDAY,),
    force: bool = False,
    *,
    audit: bool = True,
    curate: Curation | None = None,
    lookups: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Process new archives incrementally and return the outcomes of all archives.

    `weekdays` and `force` control which archives are retained permanently. An archive that arrives
    after a later-dated one from the same feed was processed is marked `late` and not audited. If
    `audit` is false, the event counts are null. The ledger counts the records produced by `curate`,
    which are also included in the release along with the `lookups`.
    """
    pending = filter_unlisted(archives, store.manifest.read())
    if not pending.isEmpty():
        run = next_run_label(store.manifest)
        store.screen(pending, run, ["arrival_date"], weekdays=weekdays, force=force)
    for run in store.unfinished_runs():
        _execute_run(archives, store, run, _RunOptions(audit, curate, lookups or {}))
    store.compact_if_due()
    return store.outcomes.read().drop("attempt")


def ledger_cycle(archives: DataFrame, store: FeedStore, **options) -> DataFrame:
    """Run `daily_cycle`, write the weekly report for each past Saturday and return the backlogs."""
    [(latest_date,)] = (
        daily_cycle(archives, store, **options).select(F.max("arrival_date")).collect()
    )
    if latest_date:
        last_run = [run for run in store.outcomes.labels() if run != UNLABELLED][-1]
        close_past_weeks(store.ledger, store.weekly_reports, latest_date, last_run)
    return store.backlogs().drop("attempt")


def run_cycle_with_retries(
    attempts: DataFrame, landing: Landing, store: FeedStore, **options
) -> DataFrame:
    """Land and process downloads numbered by `attempt`, and return a summary per feed and date.

    The digests identify the landed file, the current archive and that day's weekly copy as of the
    end of the day. Counts are summed over the day's accepted attempts.
    """
    landed_files, _ = run_concurrently(
        store.spark,
        lambda: landing.land(attempts),
        lambda: daily_cycle(attempts, store, **options),
    )

    def last_digest(condition: Column) -> Column:
        return max_by("digest", when(condition, col("attempt")))

    feed_window = Window.partitionBy("feed").orderBy("arrival_date")
    return (
        store.outcomes.read()
        .join(store.manifest.read().select(*ATTEMPT_KEY, "digest"), list(ATTEMPT_KEY))
        .groupBy(*DELIVERY_KEY)
        .agg(
            count("*").alias("n_attempts"),
            count_if(is_accepted()).alias("n_accepted"),
            last_digest(is_accepted()).alias("accepted_digest"),
            last_digest(col("retained")).alias("weekly_digest"),
            *(sum_or_zero(name).alias(name) for name in _COUNT_COLUMNS),
        )
        .join(landed_files, list(DELIVERY_KEY))
        .select(
            "feed",
            col("arrival_date").alias("download_date"),
            "n_attempts",
            "n_accepted",
            col("digest").alias("landed_digest"),
            last("accepted_digest", ignorenulls=True)
            .over(feed_window)
            .alias("current_digest"),
            "weekly_digest",
            *_COUNT_COLUMNS,
        )
    )


def _execute_run(
    archives: DataFrame, store: FeedStore, run: str, options: _RunOptions
) -> None:
    decisions = store.manifest.read_label(run)
    quarantined = decisions.filter(col("status") == "quarantined")
    store.unpack_accepted(archives, run)
    run_concurrently(
        store.spark,
        lambda: _process_accepted(store, run, options),
        lambda: store.quarantine.set_aside(archives, quarantined),
        lambda: store.shelf.rotate(archives, store.manifest.read(), run),
    )
    store.outcomes.append(_build_outcomes(store, run), run)


def _process_accepted(store: FeedStore, run: str, options: _RunOptions) -> None:
    """Register uploads, publish and optionally audit the run's accepted archives.

    The release depends on the ledger and the events. The report items depend on none of these, so
    they are built concurrently with the release.
    """
    if not options.audit or run in store.audits.labels():
        _register_uploads(store, run, options)
        _publish_updated_feeds(store, run, options)
        return

    def compare() -> tuple[Comparison, DataFrame]:
        comparison = store.comparison(run).for_report()
        return comparison, change_events(comparison)

    def record_and_publish() -> None:
        store.history.append(events, run)
        _publish_updated_feeds(store, run, options)

    (comparison, events), _ = run_concurrently(
        store.spark, compare, lambda: _register_uploads(store, run, options)
    )
    report_items, _ = run_concurrently(
        store.spark, lambda: build_report_items(comparison), record_and_publish
    )
    _write_audits(store, comparison, report_items, run)


def _register_uploads(store: FeedStore, run: str, options: _RunOptions) -> None:
    records = (options.curate or as_filed)(store.records.rows(run))
    records = records.withColumn("snapshot_date", col("arrival_date"))
    new_uploads = find_new_uploads(records, store.ledger.read(), ["feed"], ["attempt"])
    store.ledger.append(to_ledger_rows(new_uploads), run)


def _write_audits(
    store: FeedStore, comparison: Comparison, report_items: DataFrame, run: str
) -> None:
    with store.audits.begin(run) as folder:
        events = store.history.read_label(run).drop("attempt")
        write_delivery_audits(
            comparison, store.pairs(run), events, report_items, folder
        )
        if store.all_columns:
            store.column_changes.append(
                column_changes(comparison, store.pairs(run)), run
            )


def _publish_updated_feeds(store: FeedStore, run: str, options: _RunOptions) -> None:
    """Publish each feed with new uploads, as of the last delivery that added any.

    The release's `feeds` table lists the feeds it contains; earlier releases remain valid for the
    other feeds. Each feed's history is published as it was before that delivery's audit.
    """
    if run in store.releases.labels():
        return

    def sort_key_sql(date_col: str) -> str:
        return f"named_struct('day', date({date_col}), 'attempt', attempt)"

    last_added = expr(f"max({sort_key_sql('date_added')}) AS released_at")
    updated_feeds = LookupTable(
        store.ledger.read_label(run).groupBy("feed").agg(last_added), ["feed"]
    )
    if not updated_feeds.n_rows:
        return

    def filter_for_release(df: DataFrame, date_col: str, operator: str) -> DataFrame:
        condition = f"{sort_key_sql(date_col)} {operator} released_at"
        return updated_feeds.join(df, rescan=True).filter(condition).drop("released_at")

    rows = filter_for_release(store.records.rows(run), "arrival_date", "=")
    base_tables = {
        "rows": rows,
        **({"chem_records": options.curate(rows)} if options.curate else {}),
    }
    lookups = {
        **options.lookups,
        "feeds": updated_feeds.table.selectExpr(
            "feed", "released_at.day AS released_on"
        ),
        "upload_ledger": filter_for_release(store.ledger.read(), "date_added", "<="),
        "change_history": filter_for_release(store.history.read(), "new_date", "<"),
    }
    publish(store.releases, base_tables, lookups, run, replaces=False)


def _build_outcomes(store: FeedStore, run: str) -> DataFrame:
    new_uploads = store.ledger.read_label(run).select(
        "feed", "date_added", "attempt", lit("added")
    )
    events = store.history.read_label(run).select(
        "feed", "new_date", "attempt", "type_of_diff"
    )
    diff_types = dict(zip(_COUNT_COLUMNS, ("added", REMOVAL, EDIT)))
    counts = (
        events.union(new_uploads)
        .groupBy("feed", col("new_date").cast("date").alias("arrival_date"), "attempt")
        .agg(
            *(
                count_if(col("type_of_diff") == diff_type).alias(name)
                for name, diff_type in diff_types.items()
            )
        )
    )
    computed_columns = _COUNT_COLUMNS if run in store.history.labels() else ("n_added",)
    count_exprs = {
        name: when(is_accepted() & lit(name in computed_columns), zeroifnull(name))
        for name in _COUNT_COLUMNS
    }
    decisions = store.manifest.read_label(run)
    return decisions.join(counts, list(ATTEMPT_KEY), "left").withColumns(count_exprs)
