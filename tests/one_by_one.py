"""Slow, sequential reference implementations for testing the jobs that SQL cannot express."""

import csv
import hashlib
import io
import zipfile
import zlib
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from itertools import pairwise, product

import pyarrow.parquet as pq

from snapwatch.schema import DATA_COLUMNS, EDIT, EVENT_COLUMNS, REMOVAL, ROW_KEY


@dataclass
class Archive:
    feed: str
    arrival_date: date
    landed_at: datetime
    content: bytes
    rows: list[dict] = field(default_factory=list)
    records: list[dict] = field(default_factory=list)
    columns: set[str] = field(default_factory=set)
    n_members: int = 0
    n_malformed: int = 0

    def __post_init__(self):
        self.key = {"feed": self.feed, "arrival_date": self.arrival_date}
        digest = hashlib.sha256(self.content).hexdigest()
        self.size = {"n_bytes": len(self.content), "digest": digest}
        self.condition = self._read()

    def _read(self) -> str:
        try:
            archive = zipfile.ZipFile(io.BytesIO(self.content))
            members = {
                n: archive.read(n) for n in archive.namelist() if n.endswith(".csv")
            }
        except (zipfile.BadZipFile, zlib.error, EOFError):
            return "broken"
        try:
            texts = {
                name: content.decode("utf-8-sig") for name, content in members.items()
            }
        except UnicodeDecodeError:
            return "bad_encoding"
        csv.field_size_limit(1 << 30)
        for name, text in texts.items():
            header, *records = [
                r for r in csv.reader(io.StringIO(text, newline="")) if r
            ] or [[]]
            if not set(ROW_KEY) <= set(header):
                return "missing_key"
            valid_records = [
                dict(zip(header, r)) for r in records if len(r) == len(header)
            ]
            for record in valid_records:
                self.rows.append(
                    {"raw_filename": name, **{c: record.get(c) for c in DATA_COLUMNS}}
                )
            self.records += valid_records
            self.columns |= set(header)
            self.n_members += 1
            self.n_malformed += len(records) - len(valid_records)
        return "ok" if members else "no_csv"


def load_feeds(data_dir: str) -> list[list[Archive]]:
    by_feed = defaultdict(list)
    for row in pq.read_table(f"{data_dir}/landed_archives.parquet").to_pylist():
        by_feed[row["feed"]].append(Archive(**row))
    return [
        sorted(feed, key=lambda archive: archive.arrival_date)
        for feed in by_feed.values()
    ]


def readable_archives(feed: list[Archive]) -> list[Archive]:
    return [archive for archive in feed if archive.condition == "ok"]


def screen_archives(feed: list[Archive], opened: bool = True):
    """Yield each archive with its status and the previously accepted archive."""
    current = None
    for archive in feed:
        if current and len(archive.content) < len(current.content):
            yield archive, "rejected", current
        elif current and archive.content == current.content:
            yield archive, "unchanged", current
        elif opened and archive.condition != "ok":
            yield archive, "quarantined", current
        else:
            yield archive, "accepted", current
            current = archive


def is_weekly(archive: Archive, status: str) -> bool:
    return status in ("accepted", "unchanged") and archive.arrival_date.weekday() == 5


def nulls_last_key(*values) -> list:
    return [(value is None, value or "") for value in values]


def compute_events(old: Archive, new: Archive) -> list[dict]:
    columns = [name for name in DATA_COLUMNS if name in old.columns & new.columns]

    def group_by_disclosure(archive: Archive) -> dict:
        groups = defaultdict(list)
        for row in archive.rows:
            groups[row["api_number"], row["upload_key"]].append(row)
        return groups

    def compared_values(row: dict) -> tuple:
        return tuple(row[name] for name in columns)

    def first_non_null(rows: list[dict], name: str):
        non_null = [
            (row["ingredient_key"], row[name]) for row in rows if row[name] is not None
        ]
        return min(non_null)[1] if non_null else None

    old_groups = group_by_disclosure(old)
    new_groups = group_by_disclosure(new)
    events = []
    unmatched = defaultdict(list)
    changed_fields = defaultdict(set)
    for (well, upload), before in old_groups.items():
        after = new_groups.get((well, upload))
        if after is None:
            carried_values = [
                first_non_null(before, name)
                for name in ("operator_name", "job_end_date")
            ]
            events.append((well, upload, REMOVAL, "", *carried_values))
        elif Counter(map(compared_values, before)) != Counter(
            map(compared_values, after)
        ):
            for side, rows, other_rows in (
                ("1 old", before, after),
                ("2 new", after, before),
            ):
                unmatched[well] += [
                    (
                        upload,
                        side,
                        r["ingredient_key"],
                        r["operator_name"],
                        r["job_end_date"],
                    )
                    for r in rows
                    if compared_values(r) not in map(compared_values, other_rows)
                ]
            for a, b in product(before, after):
                if a["ingredient_key"] == b["ingredient_key"]:
                    changed_fields[well] |= {
                        name for name in columns if a[name] != b[name]
                    }
            if {r["ingredient_key"] for r in before} != {
                r["ingredient_key"] for r in after
            }:
                changed_fields[well] |= set(columns) - {"ingredient_key"}
    for well, rows in unmatched.items():
        if rows:
            upload, _, _, *carried_values = min(
                rows, key=lambda row: nulls_last_key(*row)
            )
            field_list = "".join(f"{name}; " for name in sorted(changed_fields[well]))
            events.append((well, upload, EDIT, field_list, *carried_values))
    return [
        {
            "feed": new.feed,
            **dict(zip(EVENT_COLUMNS, (well, upload, str(new.arrival_date), *rest))),
        }
        for well, upload, *rest in events
    ]


def archive_manifest(data_dir: str):
    return [
        {**archive.key, **archive.size}
        for feed in load_feeds(data_dir)
        for archive in feed
    ]


def archive_validation(data_dir: str):
    for archive in (archive for feed in load_feeds(data_dir) for archive in feed):
        counts = {
            "n_members": archive.n_members,
            "n_rows": len(archive.rows),
            "n_malformed": archive.n_malformed,
        }
        counts = counts if archive.condition == "ok" else dict.fromkeys(counts)
        yield {**archive.key, "status": archive.condition, **counts}


def scan_snapshot(data_dir: str):
    return [
        {**a.key, **row}
        for feed in load_feeds(data_dir)
        for a in readable_archives(feed)
        for row in a.rows
    ]


def schema_drift(data_dir: str):
    for old, new in (
        pair
        for feed in load_feeds(data_dir)
        for pair in pairwise(readable_archives(feed))
    ):
        for name in old.columns ^ new.columns:
            change = "added" if name in new.columns else "dropped"
            drift = {
                "column_name": name,
                "previous_date": old.arrival_date,
                "change": change,
            }
            yield {**new.key, **drift}


def archive_rotation(data_dir: str):
    for feed in load_feeds(data_dir):
        decisions = [
            (archive, status)
            for archive, status, _ in screen_archives(feed, opened=False)
        ]
        accepted = [archive for archive, status in decisions if status == "accepted"]
        weekly = [
            ("weekly", archive)
            for archive, status in decisions
            if is_weekly(archive, status)
        ]
        for role, archive in [
            *zip(("current", "previous"), reversed(accepted)),
            *weekly,
        ]:
            yield {"feed": archive.feed, "role": role, **archive.key, **archive.size}


def audit_snapshots(data_dir: str):
    pairs = (readable_archives(feed)[-2:] for feed in load_feeds(data_dir))
    return [
        event for pair in pairs if len(pair) == 2 for event in compute_events(*pair)
    ]


def count_changes(feed: list[Archive]):
    """Yield each archive with its status and counts of new uploads, removals and edited wells."""
    seen_uploads = set()
    for archive, status, previous in screen_archives(feed):
        counts = [None] * 3
        if status == "accepted":
            uploads = {row["upload_key"] for row in archive.rows}
            event_types = [
                e["type_of_diff"] for e in compute_events(previous or archive, archive)
            ]
            counts = [
                len(uploads - seen_uploads),
                event_types.count(REMOVAL),
                event_types.count(EDIT),
            ]
            seen_uploads |= uploads
        yield archive, status, dict(zip(("n_added", "n_removed", "n_edited"), counts))


def accepted_archives(feed: list[Archive]) -> list[Archive]:
    return [
        archive for archive, status, _ in screen_archives(feed) if status == "accepted"
    ]


def on_time_archives(feed: list[Archive]) -> list[Archive]:
    return [
        a
        for a in readable_archives(feed)
        if not any(
            b.arrival_date > a.arrival_date and b.landed_at < a.landed_at for b in feed
        )
    ]


def daily_cycle(data_dir: str):
    for feed in load_feeds(data_dir):
        for archive, status, counts in count_changes(feed):
            decision = {"status": status, "retained": is_weekly(archive, status)}
            yield {**archive.key, **decision, **counts}


def feed_ledger_cycle(data_dir: str):
    cas_lookup = pq.read_table(f"{data_dir}/cas_lookup.parquet").to_pylist()
    curated_cas = {
        row["cas_number"] for row in cas_lookup if row["bg_cas"] is not None
    } - {None}
    for feed in load_feeds(data_dir):
        report_labels, accepted_by_date = {}, {
            archive.arrival_date: archive for archive in accepted_archives(feed)
        }
        start_date, end_date = feed[0].arrival_date, feed[-1].arrival_date
        for day in (
            start_date + timedelta(n) for n in range((end_date - start_date).days + 1)
        ):
            if archive := accepted_by_date.get(day):
                new_rows = [
                    row
                    for row in archive.rows
                    if row["upload_key"] not in report_labels
                ]
                new_uploads = dict.fromkeys(row["upload_key"] for row in new_rows)
                report_labels |= new_uploads
                yield {
                    **archive.key,
                    "n_added": len(new_uploads),
                    "n_records": sum(
                        row["cas_number"] in curated_cas for row in new_rows
                    ),
                    "published": bool(new_uploads),
                    "n_ledger": len(report_labels),
                    "last_report": max(
                        filter(None, report_labels.values()), default=None
                    ),
                    "n_unreported": list(report_labels.values()).count(None),
                }
            if day.weekday() == 5:
                report_labels = {
                    key: label or str(day) for key, label in report_labels.items()
                }


def differences(old: Archive, new: Archive) -> list[tuple]:
    """Return (disclosure key, column, side) for every differing cell in the shared columns."""
    shared_columns = sorted(
        (old.columns & new.columns) - {"raw_filename", "ingredient_key"}
    )
    old_groups = defaultdict(list)
    new_groups = defaultdict(list)
    for groups, archive in ((old_groups, old), (new_groups, new)):
        for r in archive.records:
            values = (r["ingredient_key"], *map(r.get, shared_columns))
            groups[r["api_number"], r["upload_key"]].append(values)
    changed = [
        key
        for key in old_groups
        if key in new_groups and Counter(old_groups[key]) != Counter(new_groups[key])
    ]
    affected_wells = {
        key[0] for key in changed if set(old_groups[key]) != set(new_groups[key])
    }
    diffs = []
    for key in (key for key in changed if key[0] in affected_wells):
        for (a_key, *a), (b_key, *b) in product(old_groups[key], new_groups[key]):
            if a_key == b_key:
                diffs += [
                    (key, name, "n_edited")
                    for name, x, y in zip(shared_columns, a, b)
                    if x != y
                ]
        for side, groups, others in (
            ("n_old_only", old_groups, new_groups),
            ("n_new_only", new_groups, old_groups),
        ):
            unmatched = [
                row for row in groups[key] if row[0] not in {r[0] for r in others[key]}
            ]
            diffs += [(key, name, side) for name in shared_columns] * len(unmatched)
    return diffs


def audit_delivered_columns(data_dir: str):
    for old, new in (
        pair
        for feed in load_feeds(data_dir)
        for pair in pairwise(accepted_archives(feed))
    ):
        diffs = differences(old, new)
        for name in (old.columns | new.columns) - {"raw_filename", "ingredient_key"}:
            side_counts = Counter(side for _, column, side in diffs if column == name)
            counts = {
                side: side_counts[side]
                for side in ("n_edited", "n_old_only", "n_new_only")
            }
            counts["n_disclosures"] = len(
                {key for key, column, _ in diffs if column == name}
            )
            is_compared = name in old.columns & new.columns
            metadata = {
                "column_name": name,
                "previous_date": old.arrival_date,
                "compared": is_compared,
            }
            yield {
                **new.key,
                **metadata,
                **(counts if is_compared else dict.fromkeys(counts)),
            }


def restate_late_audits(data_dir: str):
    for feed in load_feeds(data_dir):
        original, restated = (
            [event for pair in pairwise(archives) for event in compute_events(*pair)]
            for archives in (on_time_archives(feed), readable_archives(feed))
        )
        yield from (
            {**event, "action": "withdrawn"}
            for event in original
            if event not in restated
        )
        yield from (
            {**event, "action": "added"} for event in restated if event not in original
        )


def stream_change_feed(data_dir: str):
    for feed in load_feeds(data_dir):
        for archive, status, previous in screen_archives(on_time_archives(feed)):
            if status == "accepted" and previous:
                yield from compute_events(previous, archive)


def stream_feed_state(data_dir: str):
    counts = defaultdict(Counter)
    current = {}
    latest_date = defaultdict(lambda: date.min)
    for row in (
        pq.read_table(f"{data_dir}/arrival_log.parquet")
        .sort_by("arrival_id")
        .to_pylist()
    ):
        feed = row["feed"]
        if row["n_bytes"] is None or row["digest"] is None:
            counts[feed]["failed"] += 1
            continue
        if row["arrival_date"] < latest_date[feed]:
            outcome = "late"
        elif feed in current and row["n_bytes"] < current[feed]["n_bytes"]:
            outcome = "rejected"
        elif feed in current and row["digest"] == current[feed]["digest"]:
            outcome = "unchanged"
        else:
            outcome, current[feed] = "accepted", row
        counts[feed][outcome] += 1
        latest_date[feed] = max(latest_date[feed], row["arrival_date"])
    for feed, outcome_counts in counts.items():
        last_accepted = current.get(feed, {})
        yield {
            "feed": feed,
            **{
                f"n_{o}": outcome_counts[o]
                for o in ("failed", "late", "rejected", "unchanged", "accepted")
            },
            "current_arrival_id": last_accepted.get("arrival_id"),
            "current_bytes": last_accepted.get("n_bytes"),
            "current_digest": last_accepted.get("digest"),
        }


REFERENCE_IMPLEMENTATIONS = {
    job.__name__: job
    for job in (
        archive_manifest,
        archive_validation,
        scan_snapshot,
        schema_drift,
        archive_rotation,
        audit_snapshots,
        daily_cycle,
        feed_ledger_cycle,
        audit_delivered_columns,
        restate_late_audits,
        stream_change_feed,
        stream_feed_state,
    )
}
