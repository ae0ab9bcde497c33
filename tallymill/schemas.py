"""Schemas for the sales and trip feeds and their input tables."""

# Sales CSV header, and the name of the CSV file inside a downloaded archive.
SALES_CSV_COLUMNS = (
    "Rank",
    "Name",
    "Platform",
    "Year",
    "Genre",
    "Publisher",
    "NA_Sales",
    "EU_Sales",
    "JP_Sales",
    "Other_Sales",
    "Global_Sales",
)
SALES_ZIP_MEMBER = "vgsales.csv"

# Trip file columns and their types, in header order. Timestamps arrive as strings.
TRIP_TYPES = {
    "vendor_id": "bigint",
    "lpep_pickup_datetime": "string",
    "lpep_dropoff_datetime": "string",
    "pu_location_id": "bigint",
    "do_location_id": "bigint",
    "passenger_count": "int",
    "trip_distance": "double",
    "fare_amount": "double",
    "total_amount": "double",
}
TRIP_COLUMNS = tuple(TRIP_TYPES)

_SALES_ROW_SCHEMA = ", ".join(
    ["rank bigint", *(f"{name.lower()} string" for name in SALES_CSV_COLUMNS[1:])]
)
_TRIP_ROW_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in TRIP_TYPES.items()
)
DOWNLOAD_SCHEMA = (
    "file_id bigint, file_name string, fetched_at timestamp_ntz, content binary"
)

INPUT_SCHEMAS = {
    "title_sales": _SALES_ROW_SCHEMA,
    "title_snapshots": (
        f"record_id bigint, snapshot_date date, received_at timestamp_ntz, {_SALES_ROW_SCHEMA}"
    ),
    "sales_archives": DOWNLOAD_SCHEMA,
    "sales_files": "file_id bigint, file_path string, landed_at timestamp_ntz, content string",
    "taxi_trips": f"record_id bigint, received_at timestamp_ntz, {_TRIP_ROW_SCHEMA}",
    "trip_files": DOWNLOAD_SCHEMA,
}
