"""Table and column descriptions for the published sales models."""

from tallymill.schemas import SALES_CSV_COLUMNS
from tallymill.sinks.warehouse import TableDescription

_REGIONS = {
    "na": "North America",
    "eu": "Europe",
    "jp": "Japan",
    "other": "all other regions",
}

STAGING_DESCRIPTION = TableDescription(
    "One row per line of the sales sheet that has a name, a platform and a year. Repeats stay.",
    {
        "rank": "Place on the sheet by global sales, best first. Meant to be unique.",
        "name": "The title, spelled as on the sheet.",
        "platform": "Code of the system that this release runs on.",
        "year": "The year in which this release came out.",
        "genre": "Kind of game; null where the sheet gives none.",
        "publisher": "The company behind the release, spelled as on the sheet.",
        **{
            f"{key}_sales": f"Copies sold in {region}, in millions."
            for key, region in _REGIONS.items()
        },
        "global_sales": "Copies sold worldwide, in millions, as stated rather than summed.",
    },
)

TABLE_DESCRIPTION = TableDescription(
    "The cleaned sales sheet of the last load, under the names in the sheet's header.",
    {name: STAGING_DESCRIPTION.columns[name.lower()] for name in SALES_CSV_COLUMNS},
)

SUMMARY_DESCRIPTION = TableDescription(
    "One row per release year, with the number of releases and what they sold.",
    {
        "year": "The year in which these releases came out.",
        "num_games": "Staged rows of that year. A title on two platforms counts twice.",
        "total_global_sales": "Sum of the worldwide figures, in millions of copies.",
        "avg_global_sales": "Mean of the worldwide figures that are known, in millions of copies.",
        **{
            f"total_{key}_sales": f"Sum of the figures for {region}, in millions of copies."
            for key, region in _REGIONS.items()
        },
    },
)
