"""Builders for small test input tables and files. All values are synthetic."""

import datetime
import io
import zipfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallymill.schemas import (
    INPUT_SCHEMAS,
    SALES_CSV_COLUMNS,
    SALES_ZIP_MEMBER,
    TRIP_COLUMNS,
)

SALES_HEADER = ",".join(SALES_CSV_COLUMNS)
TRIP_HEADER = ",".join(TRIP_COLUMNS)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(table, rows):
    """Convert dicts to an Arrow table with the input table's schema. Missing columns are null."""
    fields = (field.split() for field in INPUT_SCHEMAS[table].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    return pa.Table.from_pylist(list(rows), schema)


def create_input_df(spark, table, rows):
    return spark.createDataFrame(create_arrow_table(table, rows), INPUT_SCHEMAS[table])


def write_tables(output_dir, **rows_by_table):
    """Write all six input tables, empty unless rows are given, and return the directory path."""
    for table in INPUT_SCHEMAS:
        rows = rows_by_table.get(table, [])
        pq.write_table(
            create_arrow_table(table, rows), Path(output_dir, f"{table}.parquet")
        )
    return str(output_dir)


def read_rows(data_dir, table):
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def write_files(output_dir, files):
    for name, content in files.items():
        path = Path(output_dir, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())


def day(day_of_month):
    return datetime.date(2024, 3, day_of_month)


def at(iso_timestamp):
    return datetime.datetime.fromisoformat(iso_timestamp)


def make_sales_row(
    rank=1, name="Alpha", platform="P1", year="2006", global_sales="1", **others
):
    return dict(
        rank=rank,
        name=name,
        platform=platform,
        year=year,
        global_sales=global_sales,
        **others,
    )


def make_snapshot_rows(rows_by_day):
    """Flatten ``{day of March: [row, ...]}`` into numbered rows received on their snapshot date."""
    dated_rows = [
        (day_of_month, row)
        for day_of_month, rows in rows_by_day.items()
        for row in rows
    ]
    return [
        {
            "record_id": record_id,
            "snapshot_date": day(day_of_month),
            "received_at": datetime.datetime(2024, 3, day_of_month, 1),
            **row,
        }
        for record_id, (day_of_month, row) in enumerate(dated_rows)
    ]


def make_trip(
    record_id, pickup="2024-03-01 10:00:00", dropoff="2024-03-01 10:10:00", **others
):
    return {
        "record_id": record_id,
        "received_at": at("2024-03-01 12:00:00"),
        "vendor_id": 1,
        "lpep_pickup_datetime": pickup,
        "lpep_dropoff_datetime": dropoff,
        "pu_location_id": 1,
        "do_location_id": 2,
        "passenger_count": 1,
        "trip_distance": 2.0,
        "fare_amount": 8.0,
        "total_amount": 10.0,
        **others,
    }


def make_download(file_id, file_name, content, hour=0):
    fetched_at = datetime.datetime(2024, 3, 10, hour, 30)
    return dict(
        file_id=file_id, file_name=file_name, fetched_at=fetched_at, content=content
    )


def make_csv(*lines, header=SALES_HEADER):
    return "".join(f"{line}\n" for line in (header, *lines))


def make_zip(
    content, member=SALES_ZIP_MEMBER, compression=zipfile.ZIP_DEFLATED, others=()
):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in [*others, (member, content)]:
            archive.writestr(name, text)
    return buffer.getvalue()
