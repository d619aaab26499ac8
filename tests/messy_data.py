"""Generators for small random tables with many edge cases.

All data is synthetic, including the corrupt archives and garbled text. Keys and values are drawn
from very small domains so that nulls, blanks, duplicates and ties occur in every combination.
"""

import csv
import io
import random
import zipfile
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from snapwatch.schema import (
    DATA_COLUMNS,
    DETAIL_COLUMNS,
    EDIT,
    HEADER_COLUMNS,
    REMOVAL,
    TABLE_SCHEMAS,
)

TEXTS = [
    None,
    "",
    " ",
    "a",
    "A ",
    "é",
    "e\u0301",
    "\U0001f9ea",
    "\uff5e",
    "NA",
    "null",
    "#x",
]
TEXTS += ['say "b"', "US$ 5", "x,y", "two\r\nlines", "back\\slash", "~", "1:a|"]
NUMBERS = [
    None,
    "",
    "1",
    "1.0",
    "01.00",
    "-0",
    "0.00",
    "10",
    "4,250",
    "NaN",
    "12.345",
    "7\n",
]
DATES = [
    None,
    "",
    "2023-12-30",
    "2023-12-31",
    "2022-02-30",
    "3/7/2021",
    "2021-03-07",
    "2023-1-5",
]
DATES += ["2023-11-04", "2023-11-05\n", "2024-02-29"]
WELLS = [None, "", "00000000000000", *(f"0{i}" for i in range(1, 15))]
UPLOADS = [None, "", *(f"u{i}" for i in range(40))]
OPERATORS = [None, "", "Acme", "acme", "Acme ", "Bolt", "Core", "Écho", "Dune"]
CHEMICALS = [None, "", "50-00-0", "050-00-0", "64-17-5", "secret", "7732-18-5"]
FILES = [None, "", "a.csv", "b c+d.csv", "_é%20/x=1.csv", "007"]
FEEDS = ["north", "", "a/b c%41", "é"]
VALUES_BY_COLUMN = {
    "api_number": WELLS,
    "upload_key": UPLOADS,
    "ingredient_key": [None, "", "i1", "i2", "i3", "i4", "i5", "i6"],
    "job_end_date": DATES,
    "operator_name": OPERATORS,
    "state_name": [None, "", "Ohia", "Texa"],
    "total_base_water_volume": NUMBERS,
    "tvd": NUMBERS,
    "cas_number": CHEMICALS,
    "percent_of_job": [None, "", "1", "1", "1", "1.0"],
}
SNAPSHOT_DATES = [date(2024, 1, day) for day in (3, 6, 10, 13, 18, 21, 23, 29)]


def write_tables(output_dir, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    snapshot_rows = [
        {**row, **apply_export_quirks(row, day), "snapshot_date": day}
        for day, rows in zip(SNAPSHOT_DATES, generate_snapshots(rng, size=36))
        for row in rows
    ]

    def generate_rows(count: int, **choices: list) -> list[dict]:
        rows = [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 5)

    field_lists = [
        None,
        "",
        "tvd; purpose; ",
        "purpose;tvd",
        " tvd ;; tvd; TVD; ",
        "a b;\tc",
    ]
    return {
        "snapshot_rows": snapshot_rows,
        "chem_records": [
            {
                **row,
                "bg_cas": row["cas_number"],
                **({"upload_key": "stray"} if i % 97 == 0 else {}),
            }
            for i, row in enumerate(snapshot_rows)
            if i % 150 > 12
        ],
        "upload_ledger": generate_rows(
            40,
            upload_key=UPLOADS,
            date_added=DATES,
            num_records=[None, 0, 1, 2, 3],
            weekly_report=[None, None, *TEXTS],
        ),
        "change_history": generate_rows(
            60,
            api_number=WELLS,
            upload_key=[*UPLOADS, *(f"old{i}" for i in range(60))],
            new_date=DATES[1:],
            type_of_diff=[EDIT, EDIT, REMOVAL, "other"],
            fields_changed=field_lists,
            operator_name=[*OPERATORS, *TEXTS],
            orig_date=DATES,
        ),
        "company_lookup": generate_rows(
            12, raw_name=[*OPERATORS, "a"], company=[None, "", "Bolt", "z"]
        ),
        "cas_lookup": generate_rows(
            16,
            cas_number=CHEMICALS[:-1],
            bg_cas=[None, "x", "y"],
            category=["valid", None, "valid"],
        ),
        "arrival_log": arrival_log(rng),
        "landed_archives": [
            row for feed in FEEDS for row in landed_archives(rng, feed)
        ],
    }


def apply_export_quirks(row: dict, day: date) -> dict:
    """Return overrides that name one file by date and uppercase a flag in bulk from the 10th on."""
    overrides = {"raw_filename": f"{day}.csv"} if row["raw_filename"] == "a.csv" else {}
    if row["state_name"]:
        overrides["federal_well"] = "True" if day.day < 10 else "TRUE"
    return overrides


def generate_snapshots(rng: random.Random, size: int):
    """Yield snapshots indefinitely, deriving each from the last through small random mutations."""

    def random_values(columns) -> dict:
        return {name: rng.choice(VALUES_BY_COLUMN.get(name, TEXTS)) for name in columns}

    def random_ingredient() -> dict:
        return {
            **random_values(("ingredient_key", *DETAIL_COLUMNS)),
            "raw_filename": rng.choice(FILES),
        }

    def random_disclosure() -> list[dict]:
        header = random_values(HEADER_COLUMNS)
        return [{**header, **random_ingredient()} for _ in range(rng.randint(1, 7))]

    def update_all(rows: list[dict], **updates) -> list[dict]:
        return [{**row, **updates} for row in rows]

    def random_edit() -> dict:
        return random_values(
            [rng.choice([*DATA_COLUMNS[2:], *list(VALUES_BY_COLUMN)[2:] * 3])]
        )

    mutations = [
        *[lambda rows: rows] * 3,
        *[lambda rows: update_all(rows, **random_edit())] * 2,
        *[lambda rows: [*rows[1:], {**rows[0], **random_edit()}]] * 3,
        *[lambda rows: update_all(rows, upload_key=f"r{rng.randrange(5)}")] * 3,
        lambda rows: update_all(rows, **random_values(["api_number"])),
        lambda rows: update_all(rows, raw_filename=rng.choice(FILES)),
        lambda rows: rows + [rows[0]] * rng.randint(1, 4),
        lambda rows: [*rows, {**rows[0], **random_ingredient()}],
        lambda rows: rows[1:] or rows,
    ]
    histories = [[random_disclosure()] for _ in range(size)]
    while True:
        yield [
            row for versions in histories if rng.random() > 0.1 for row in versions[-1]
        ]
        for versions in histories:
            versions.append(
                rng.choice(versions)
                if rng.random() < 0.15
                else rng.choice(mutations)(versions[-1])
            )
        histories += [[random_disclosure()], [random_disclosure()]]


def arrival_log(rng: random.Random) -> list[dict]:
    return [
        {
            "arrival_id": i * i - 50,
            "feed": rng.choice([*FEEDS, FEEDS[0], f"rare{i // 60}"]),
            "arrival_date": date(2023, 9, 1)
            + timedelta(i // 5 - rng.choice([0, 0, 0, 0, 3])),
            "n_bytes": rng.choice([None, *range(i // 25, i // 25 + 4)]),
            "digest": rng.choice([None, "", "a", "b", "c", "A"]),
        }
        for i in range(200)
    ]


def make_zip(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def make_csv_bytes(
    rows: list[dict], columns=DATA_COLUMNS, line_terminator: str = "\r\n"
) -> bytes:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerows([columns, *([row.get(name) for name in columns] for row in rows)])
    return buffer.getvalue().encode()


def landed_archives(rng: random.Random, feed: str) -> list[dict]:
    archives: list[dict] = []
    for offset, rows in zip(range(16), generate_snapshots(rng, size=8)):
        dropped_column = rng.choice([None, None, "tvd", "operator_name", "cas_number"])
        members = {"readme.txt": b"\xff not a table"}
        for part in range(3):
            columns = [
                *(name for name in DATA_COLUMNS if name != dropped_column),
                rng.choice("xxxxy"),
            ]
            rng.shuffle(columns)
            part_rows = [
                {**row, "x": row["tvd"], "y": offset // 3} for row in rows[part::3]
            ]
            body = make_csv_bytes(part_rows, columns, rng.choice(["\n", "\r\n"]))
            bom = rng.choice([b"", b"\xef\xbb\xbf"])
            trailer = rng.choice([b"", b"\n", b"too,short"])
            members[f"d/{part}.csv"] = bom + body + trailer
        valid_zip = make_zip(
            members, rng.choice([zipfile.ZIP_DEFLATED] * 20 + [zipfile.ZIP_STORED])
        )
        faulty_payloads = [
            b"",
            b"<html>Service unavailable</html>" * 500,
            valid_zip[:-30],
            valid_zip[:300] + b"flipped" + valid_zip[307:],
            make_zip({"readme.txt": b"no tables", "upper.CSV": members["d/0.csv"]}),
            make_zip({**members, "latin.csv": members["d/0.csv"] + b"\xe9"}),
            make_zip({**members, "empty.csv": b""}),
            *(previous["content"] for previous in archives[-2:] * 2),
        ]
        arrival_date = date(2024, 1, 1) + timedelta(offset)
        scheduled_at = datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(offset)
        archives.append(
            {
                "feed": feed,
                "arrival_date": arrival_date,
                "landed_at": scheduled_at + timedelta(rng.choice([0] * 8 + [1, 3])),
                "content": (
                    rng.choice(faulty_payloads) if rng.random() < 0.4 else valid_zip
                ),
            }
        )
    return archives
