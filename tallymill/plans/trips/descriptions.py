"""Table and column descriptions for the published trip models."""

from tallymill.plans.trips.models import TRIP_STAGING
from tallymill.sinks.warehouse import TableDescription

STAGING_DESCRIPTION = TableDescription(
    "One row per trip record with at least one passenger. Repeats and refunds stay.",
    {
        "pickup_datetime": "The date on which the ride began; null if its time was not valid.",
        "dropoff_datetime": "The date on which the ride ended; null if its time was not valid.",
        "passenger_count": "How many people rode, as the vendor reported it.",
        "trip_distance": "Length of the ride in miles.",
        "fare_amount": "The price of the ride alone. Negative for a refund.",
        "total_amount": "Everything that was charged, the fare included.",
    },
)

TABLE_DESCRIPTION = TableDescription(
    "The cleaned trip records of the last load, under the names in the files' header.",
    {
        **{
            source: STAGING_DESCRIPTION.columns[name]
            for name, source in TRIP_STAGING.sources.items()
        },
        "record_id": "The number that the record was given when it arrived.",
        "received_at": "When the record arrived.",
        "vendor_id": "The company that sent the record.",
        "pu_location_id": "The zone in which the ride began.",
        "do_location_id": "The zone in which the ride ended.",
    },
)

SUMMARY_DESCRIPTION = TableDescription(
    "One row per pickup date, with the number of trips, their miles and their fares.",
    {
        "trip_date": "The pickup date; null gathers the trips without a valid one.",
        "total_trips": "Staged records of that date, refunds included.",
        "total_distance": "Sum of the known distances, in miles.",
        "total_fare": "Sum of the known fares, with refunds taken off.",
    },
)
