"""Column sets and types of the trip services, as typed tables carry them.

Each layout is an ordered list of ``(column, spark_type)``.  CSV cells bind to
these names case-insensitively; the ``aliases`` of a layout name other header
spellings seen in the landed files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Typed yellow trip record, in table order.
YELLOW_COLUMNS = [
    ("VendorID", "bigint"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("RatecodeID", "bigint"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("source_file", "string"),
]

# Typed green trip record as converted from the monthly CSV files, in the
# order of the published green file layout.
GREEN_CSV_COLUMNS = [
    ("VendorID", "bigint"),
    ("lpep_pickup_datetime", "timestamp_ntz"),
    ("lpep_dropoff_datetime", "timestamp_ntz"),
    ("store_and_fwd_flag", "string"),
    ("RatecodeID", "bigint"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("ehail_fee", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("payment_type", "bigint"),
    ("trip_type", "bigint"),
    ("congestion_surcharge", "double"),
]

# Typed for-hire-vehicle record as converted from the monthly CSV files.
FHV_CSV_COLUMNS = [
    ("dispatching_base_num", "string"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("PUlocationID", "bigint"),
    ("DOlocationID", "bigint"),
    ("SR_Flag", "bigint"),
    ("affiliated_base_number", "string"),
]

# Cell texts that mean "missing" in the green files.
GREEN_NULL_TOKENS = ["", "NA", "N/A", "null", "NaN"]
# In the FHV files only an empty cell is missing; other text is kept as is.
FHV_NULL_TOKENS = [""]

# Columns of the common staged trip model shared by every service.
STAGED_COLUMNS = [
    ("service", "string"),
    ("vendor_id", "bigint"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("pickup_location_id", "bigint"),
    ("dropoff_location_id", "bigint"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("fare_amount", "double"),
    ("tip_amount", "double"),
    ("total_amount", "double"),
    ("payment_type", "bigint"),
    ("dispatching_base_num", "string"),
    ("source_file", "string"),
]


@dataclass(frozen=True)
class CsvLayout:
    """How one service's landed CSV files are decoded and typed."""

    service: str
    columns: list
    encoding: str
    null_tokens: list
    # Integer cells may be written as '1.0' in some files.
    integer_trailing_zero: bool
    # Cells may stand in double quotes.
    quoted: bool = False
    aliases: dict = field(default_factory=dict)

    @property
    def names(self) -> list:
        return [c for c, _ in self.columns]


GREEN_LAYOUT = CsvLayout(
    service="green",
    columns=GREEN_CSV_COLUMNS,
    encoding="US-ASCII",
    null_tokens=GREEN_NULL_TOKENS,
    integer_trailing_zero=True,
)

FHV_LAYOUT = CsvLayout(
    service="fhv",
    columns=FHV_CSV_COLUMNS,
    encoding="ISO-8859-1",
    null_tokens=FHV_NULL_TOKENS,
    integer_trailing_zero=False,
)

YELLOW_LAYOUT = CsvLayout(
    service="yellow",
    columns=[column for column in YELLOW_COLUMNS if column[0] != "source_file"],
    encoding="UTF-8",
    null_tokens=GREEN_NULL_TOKENS,
    integer_trailing_zero=True,
    quoted=True,
)

LAYOUTS = {"green": GREEN_LAYOUT, "fhv": FHV_LAYOUT}


def ddl(columns: list) -> str:
    """A DDL string such as ``a bigint, b string`` for a column list."""
    return ", ".join(f"`{c}` {t}" for c, t in columns)
