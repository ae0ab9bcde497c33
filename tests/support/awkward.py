"""Generate edge-case input tables. All values, including malformed ones, are synthetic."""

import datetime
import gzip
import math
import random
import zipfile

from tests.support.tables import (
    SALES_HEADER,
    TRIP_HEADER,
    at,
    day,
    make_download,
    make_csv,
    make_trip,
    make_zip,
)

NAMES = [
    *("Alpha", "alpha", "Alpha ", "Alpha 2", " ", "", "N/A", "#1", "Beta, Part II"),
    *('Say "Hi"', "Café", "Cafe\u0301", "\uff5e", "\U0001f3b2", "Long " * 900, None),
]
PLATFORMS = ["P1", "P2", "p1", "P1 ", "2600", "\uff30", "\U0001f3ae", None]
YEARS = [
    *(
        "2005",
        "2006",
        "2007",
        "2009",
        "2010",
        "2007.9",
        " 2006\t",
        "+2006",
        "2005.",
        ".5",
        "-1",
    ),
    *(
        "2147483647",
        "-2147483648",
        "2147483648",
        "2e3",
        "N/A",
        ".",
        "\uff12\uff10",
        "",
        None,
    ),
]
GENRES = ["Sports", "sports", "Racing", "N/A", "", None]
PUBLISHERS = [
    *(
        "Acme Studios",
        "ACME-Studios",
        "Acme Studio",
        "Acme Stodio",
        "Acme Stodia",
        "Acme",
        "Acne",
    ),
    *("Étoile Games", "étoile Games", "\U0001f3b2toile Games", "!!", "", "N/A", None),
]
SALES_VALUES = [
    "0",
    "0.01",
    "0.125",
    "0.5",
    "1",
    "1.5",
    "41.49",
    " 2 ",
    "1e-2",
    "-0.25",
    "-0",
    ".5",
]
MALFORMED_SALES_VALUES = ["1,25", "-", " ", "1\x01", None]
NON_FINITE_SALES_VALUES = ["NaN", "Infinity", "-Infinity"]
MALFORMED_TIMESTAMPS = [
    *(
        "2024-02-30 10:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 23:59:60",
        "2024-03-01T10:00:00",
    ),
    *(
        "2024-03-01",
        "2024-3-1 10:00:00",
        " 2024-03-01 10:00:00",
        "0000-01-01 00:00:00",
        None,
    ),
]
EDGE_CASE_AMOUNTS = [0.0, -0.0, -8.0, 900.0, math.nan, math.inf, None]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    sales_rows = [_generate_sales_row(rng) for _ in range(600)]
    return {
        "title_sales": sales_rows
        + sales_rows[:40]
        + [{**sales_rows[0], "name": "Copy", "year": "2006"}] * 300,
        "title_snapshots": _generate_snapshots(rng),
        "taxi_trips": _generate_trips(rng),
        "sales_files": _generate_sales_files(rng),
        "sales_archives": _generate_sales_archives(rng),
        "trip_files": _generate_trip_files(rng),
    }


def _generate_sales_row(rng):
    year = rng.choice(YEARS[:5] * 3 + YEARS)
    # A single NaN propagates through a sum, so limit non-finite values to two of the years.
    sales_values = (
        SALES_VALUES * 3
        + MALFORMED_SALES_VALUES
        + (NON_FINITE_SALES_VALUES if year in ("2009", "-1") else [])
    )
    return {
        "rank": rng.choice([None, -(2**63), 2**63 - 1, 2**40, *range(-3, 150)]),
        "name": rng.choice(NAMES + [f"Game {number}" for number in range(12)]),
        "platform": rng.choice(PLATFORMS),
        "year": year,
        "genre": rng.choice(GENRES),
        "publisher": rng.choice(PUBLISHERS),
        **{
            f"{region}_sales": rng.choice(sales_values)
            for region in ("na", "eu", "jp", "other", "global")
        },
    }


def _generate_snapshots(rng):
    """Generate daily snapshots in which titles are updated, deleted and reinserted.

    Day 4 is missing, day 3 passes its quality checks and day 7 stages no rows.
    """
    titles = [{**_generate_sales_row(rng), "rank": rank} for rank in range(60)]
    rows = []
    for day_of_month in (1, 2, 3, 5, 6, 7, 8, 9, 10):
        for row in titles:
            if rng.random() < 0.3:
                column = rng.choice(
                    ["rank", "year", "genre", "na_sales", "global_sales"]
                )
                row[column] = _generate_sales_row(rng)[column]
            if rng.random() < 0.85:
                rows.append({**row, "snapshot_date": day(day_of_month)})
    rng.shuffle(rows)
    for record_id, row in enumerate(rows):
        delay = datetime.timedelta(hours=rng.choice([0, 1, 1, 1, 24, 120]))
        row.update(
            record_id=record_id, received_at=at(str(row["snapshot_date"])) + delay
        )
        if row["snapshot_date"] == day(3):
            row.update(rank=record_id, global_sales="NaN")
        if row["snapshot_date"] == day(7):
            row.update(platform=None)
    return rows


def _generate_trips(rng):
    """Generate trips around a DST transition, on a half-hour grid so that many share endpoints."""
    start_dates = ["2024-01-31", "2024-03-09", "2024-03-09", "2024-03-24", "2071-06-09"]
    records = []
    for record_id in range(700):
        start = at(rng.choice(start_dates))
        pickup = start + datetime.timedelta(minutes=30 * rng.randrange(100))
        duration_seconds = rng.choice(
            [-60, 0, 1, 600, 1800, 1800, 3600, 10800, 86400, 86401, 10**7]
        )
        dropoff = pickup + datetime.timedelta(seconds=duration_seconds)
        delay = rng.choice([-1, 0, 600, 7200, 7200, 86400, 86400.5, 40 * 86400])
        fare = rng.choice([8.0, 8.0, 8.5, 9.0, 12.25, 30.0] * 8 + EDGE_CASE_AMOUNTS)
        records.append(
            make_trip(
                record_id,
                rng.choice([str(pickup)] * 80 + MALFORMED_TIMESTAMPS),
                rng.choice([str(dropoff)] * 80 + MALFORMED_TIMESTAMPS),
                received_at=min(
                    pickup + datetime.timedelta(seconds=delay), at("2024-05-01")
                ),
                vendor_id=rng.choice([1, 2, None]),
                pu_location_id=rng.choice([1, 1, 1, 2, 3, -4, None]),
                do_location_id=rng.choice([1, 2, 5, None]),
                passenger_count=rng.choice([1, 1, 1, 1, 2, 2**31 - 1, 0, -1, None]),
                trip_distance=rng.choice(
                    [0.5, 1.25, 3.0, 100.0] * 10 + EDGE_CASE_AMOUNTS
                ),
                fare_amount=fare,
                total_amount=rng.choice([fare, 9.0, 40.0] * 5 + EDGE_CASE_AMOUNTS),
            )
        )
    for record_id, charge in enumerate(records[100:160], start=len(records)):
        negated = {
            name: charge[name] and -charge[name]
            for name in ("fare_amount", "total_amount")
        }
        records.append({**charge, **negated, "record_id": record_id})
    duplicates = [
        {
            **record,
            "record_id": -index,
            "received_at": rng.choice(records)["received_at"],
        }
        for index, record in enumerate(records[::5] + records[:1] * 200, start=1)
    ]
    return records + duplicates


def _format_csv_line(values):
    def format_field(value):
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '\\"') + '"'
            if value == "" or {*text} & {*',"'}
            else text
        )

    return ",".join(map(format_field, values))


def _generate_sales_lines(rng, count=25):
    malformed_lines = [
        "7,Short,P1,2006",
        "8,Long,P1,2006,,,1,1,1,1,4,extra,more",
        ",,,",
        "x,Bad,P1,2006",
    ]
    return [
        *(_format_csv_line(_generate_sales_row(rng).values()) for _ in range(count)),
        *malformed_lines,
        "",
        " \t",
    ]


def _generate_sales_files(rng):
    def generate_csv(header=SALES_HEADER):
        return make_csv(*_generate_sales_lines(rng), header=header)

    contents = {
        "raw/plain.csv": generate_csv(),
        "raw/crlf.csv": "\ufeff\r\n \r\n" + generate_csv().replace("\n", "\r\n"),
        "raw/no line end.csv": generate_csv() + "9,Last,P1,2006",
        "raw/header twice.csv": generate_csv() + generate_csv(),
        "raw/10:30 [a]{b}+%41*é.csv": generate_csv(),
        "raw/other header.csv": generate_csv("a,b"),
        "raw/empty.csv": "",
        "raw/blank.csv": "\ufeff \n\n",
        "raw/only header.csv": SALES_HEADER,
        "raw/_hidden.csv": generate_csv(),
        "raw/.hidden.csv": generate_csv(),
        "raw/upper.CSV": generate_csv(),
        "raw/old.csv.bak": generate_csv(),
        "raw/folder.csv/nested.csv": generate_csv(),
        "../outside.csv": generate_csv(),
        "incoming/spaced.csv": generate_csv(SALES_HEADER.upper().replace(",", " , ")),
        "incoming/swapped.csv": generate_csv(
            SALES_HEADER.replace("Name,Platform", '"Platform",Name')
        ),
        "incoming/repeated.csv": generate_csv(
            'Score,Name,Platform,Year,name,,"a,b",Score,Rank,'
        ),
        "incoming/no year.csv": generate_csv(SALES_HEADER.replace("Year", "Released")),
        "incoming/wide.csv": make_csv(
            "," * 40 + "Wide,P1,2006", header="x," * 39 + SALES_HEADER
        ),
    }
    return [
        dict(
            file_id=n,
            file_path=path,
            landed_at=at(f"2024-03-0{1 + n % 3}"),
            content=content,
        )
        for n, (path, content) in enumerate(contents.items())
    ]


def _generate_sales_archives(rng):
    def generate_csv():
        return make_csv(*_generate_sales_lines(rng))

    uncompressed_zip = make_zip(generate_csv(), compression=zipfile.ZIP_STORED)
    return [
        make_download(1, "a.zip", make_zip(generate_csv()), hour=1),
        make_download(
            2,
            "a.zip",
            make_zip(generate_csv(), others=[("readme.txt", "hello")]),
            hour=3,
        ),
        make_download(3, "a.zip", make_zip(generate_csv()), hour=2),
        make_download(4, "a.zip", make_zip(generate_csv())[:-30], hour=4),
        make_download(
            5, "A.zip", make_zip("\ufeff\r\n" + generate_csv().replace("\n", "\r\n"))
        ),
        make_download(7, 'b, "c"+%41\n.zip', uncompressed_zip),
        make_download(6, 'b, "c"+%41\n.zip', make_zip(generate_csv())),
        make_download(
            8, "", make_zip(make_csv("1,Named,P1,2006", header="any,header"))
        ),
        make_download(
            9, "bad checksum.zip", uncompressed_zip.replace(b"Short", b"Shirt")
        ),
        make_download(
            10, "nested.zip", make_zip(generate_csv(), member="backup/vgsales.csv")
        ),
        make_download(
            11, "latin.zip", make_zip(generate_csv().encode() + b"1,Caf\xe9,P1,2006\n")
        ),
        make_download(12, "nothing.zip", b""),
        make_download(13, "page.zip", b"<html>Try again later.</html>"),
        make_download(14, "emptied.zip", make_zip(generate_csv()), hour=1),
        make_download(15, "emptied.zip", make_zip(""), hour=2),
    ]


def _generate_trip_files(rng):
    def generate_csv(header=TRIP_HEADER):
        records = rng.sample(_generate_trips(rng), 30)
        lines = [_format_csv_line(list(record.values())[2:]) for record in records]
        lines = [
            line.replace("nan", "NaN").replace("inf", "Infinity") for line in lines
        ]
        malformed_lines = [
            "1,,,1,2,1",
            "x,,,1.0,2,1,N/A,1,1,extra",
            "1,,,1,2,1.5",
            "1,,,1,2,3000000000",
            "",
        ]
        return make_csv(*lines, *malformed_lines, header=header).encode()

    multi_member_csv = generate_csv()
    return [
        make_download(1, "a.csv.gz", gzip.compress(generate_csv()), hour=1),
        make_download(2, "a.csv.gz", gzip.compress(generate_csv()), hour=2),
        make_download(3, "a.csv.gz", gzip.compress(generate_csv())[:-5], hour=3),
        make_download(
            4,
            "b.csv",
            gzip.compress(multi_member_csv[:500])
            + gzip.compress(multi_member_csv[500:]),
        ),
        make_download(
            5,
            "plain.csv.gz",
            b"\xef\xbb\xbf\r\n" + generate_csv().replace(b"\n", b"\r\n"),
        ),
        make_download(6, "upper.csv", generate_csv(TRIP_HEADER.upper())),
        make_download(7, "latin.csv", generate_csv() + b"\xe9\n"),
        make_download(8, "nothing.csv.gz", b""),
        make_download(9, "trailing.csv.gz", gzip.compress(generate_csv()) + b"junk"),
        make_download(10, "only header.csv", TRIP_HEADER.encode()),
    ]
