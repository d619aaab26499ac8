"""Streaming job that generates change events from incoming archives."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from snapwatch.operators.events import change_events
from snapwatch.plans.daily import FeedStore
from snapwatch.plans.intake import filter_unlisted
from snapwatch.schema import LANDED_ARCHIVES_SCHEMA
from snapwatch.streaming.inbox import read_inbox, start


def watch_archives(
    inbox: str, store: FeedStore, every: str | None = None
) -> StreamingQuery:
    """Validate each archive and append its changes since the last accepted one to the history.

    Archives must arrive in `landed_at` order. All are recorded in the store's manifest, but late,
    unreadable, undersized and duplicate archives are not audited.
    """

    def process_batch(archives: DataFrame, label: str) -> None:
        new_archives = filter_unlisted(archives, store.manifest.read(before=label))
        store.screen(new_archives, label, order=["landed_at", "arrival_date"])
        store.unpack_accepted(archives, label)
        store.history.append(change_events(store.comparison(label)), label)
        store.compact_if_due()

    return start(
        read_inbox(store.spark, inbox, LANDED_ARCHIVES_SCHEMA),
        store.path,
        process_batch,
        every,
    )
