"""Layouts of the broker's four feeds and the specs that refine them.

Column names and orders are the formats the sources deliver; they must match
the landed files exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

# Postal-code (CEP) lookup columns as landed, before ingestion_time.
POSTAL_COLUMNS = (
    "cep", "logradouro", "complemento", "unidade", "bairro", "localidade", "uf",
    "estado", "regiao", "ibge", "gia", "ddd", "siafi", "requestedAt",
)

# Client extract columns as landed, before ingestion_time.
INVESTOR_COLUMNS = (
    "id", "name", "email", "phone", "postal_code", "doc_number", "doc_type",
    "account_number", "account_type", "inv_prof_type", "inv_prof_monthly_income",
    "inv_prof_patrimony", "inv_prof_objectives", "updatetime",
)

# Fields of one element of a quote page's "results" array, in landed order.
QUOTE_RESULT_FIELDS = (
    "currency", "shortName", "longName", "regularMarketChange",
    "regularMarketChangePercent", "regularMarketTime", "regularMarketPrice",
    "regularMarketDayHigh", "regularMarketDayRange", "regularMarketDayLow",
    "regularMarketVolume", "regularMarketPreviousClose", "regularMarketOpen",
    "fiftyTwoWeekRange", "fiftyTwoWeekLow", "fiftyTwoWeekHigh", "symbol",
    "priceEarnings", "earningsPerShare", "logourl",
)

# Page-level fields repeated on every landed quote row.
QUOTE_ROOT_FIELDS = ("requestedAt", "took")

# Broker envelope columns kept in bronze.
ENVELOPE_COLUMNS = ("SequenceNumber", "Offset", "EnqueuedTimeUtc", "SystemProperties", "Properties")

# Capture folders of archived messages.
CAPTURE_PARTITIONS = ("event_hub", "topic", "dat_ref_carga")

# Lineage columns every bronze table ends with.
LINEAGE_COLUMNS = ("raw_input_file_name", "process_timestamp")

# Text rendering of ingestion times written to the raw zone.
INGESTION_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

MONEY = "decimal(23,3)"
PERCENT = "decimal(6,3)"
RATIO = "decimal(30,3)"


@dataclass(frozen=True)
class SilverSpec:
    """How one bronze feed becomes a keyed silver table.

    ``types`` are applied in order (text to int, decimal(p,s) or timestamp,
    unparsable text becoming NULL); ``keys`` use the typed values; the kept
    row per key is the first under ``newest_by`` (each greatest first, NULLs
    last); ``columns`` is the silver layout.  ``masked`` tables go through the
    masking policies before they are stored or quarantined.
    """

    entity: str
    source_table: str
    target_table: str
    types: tuple[tuple[str, str], ...]
    keys: tuple[str, ...]
    newest_by: tuple[str, ...]
    columns: tuple[str, ...]
    event_time: str
    masked: bool = False
    transforms: tuple[tuple[str, str], ...] = ()


POSITIONS = SilverSpec(
    entity="orders",
    source_table="bronze.orders",
    target_table="silver.orders",
    types=(("clientId", "int"), ("quantity", "int"), ("timestamp", "timestamp")),
    keys=("clientId", "symbol"),
    newest_by=("timestamp", "SequenceNumber"),
    columns=("SequenceNumber", "symbol", "clientId", "quantity", "timestamp"),
    event_time="timestamp",
)

QUOTE_NUMBERS = (
    ("regularMarketChange", MONEY),
    ("regularMarketChangePercent", PERCENT),
    ("regularMarketPrice", MONEY),
    ("regularMarketDayHigh", MONEY),
    ("regularMarketDayLow", MONEY),
    ("regularMarketVolume", MONEY),
    ("regularMarketPreviousClose", MONEY),
    ("regularMarketOpen", MONEY),
    ("fiftyTwoWeekLow", MONEY),
    ("fiftyTwoWeekHigh", MONEY),
    ("priceEarnings", RATIO),
    ("earningsPerShare", RATIO),
)

QUOTES = SilverSpec(
    entity="stockquotes",
    source_table="bronze.stockquotes",
    target_table="silver.stockquotes",
    types=QUOTE_NUMBERS
    + (("regularMarketTime", "timestamp"), ("requestedAt", "timestamp"), ("ingestion_time", "timestamp")),
    keys=("symbol",),
    newest_by=("requestedAt", "page_id", "result_index"),
    columns=(
        "symbol", "currency", "shortName", "longName", "regularMarketChange",
        "regularMarketChangePercent", "regularMarketTime", "regularMarketPrice",
        "regularMarketDayHigh", "regularMarketDayLow", "regularMarketVolume",
        "regularMarketPreviousClose", "regularMarketOpen", "fiftyTwoWeekLow",
        "fiftyTwoWeekHigh", "priceEarnings", "earningsPerShare", "requestedAt",
    ),
    event_time="requestedAt",
)

INVESTORS = SilverSpec(
    entity="clients",
    source_table="bronze.clients",
    target_table="silver.clients",
    types=(
        ("id", "int"),
        ("inv_prof_monthly_income", MONEY),
        ("inv_prof_patrimony", MONEY),
        ("updatetime", "timestamp"),
        ("ingestion_time", "timestamp"),
    ),
    keys=("id",),
    newest_by=("updatetime", "ingestion_time", "raw_input_file_name"),
    columns=INVESTOR_COLUMNS + ("ingestion_time", "raw_input_file_name"),
    event_time="updatetime",
    masked=True,
)

POSTAL_CODES = SilverSpec(
    entity="ceps",
    source_table="bronze.ceps",
    target_table="silver.ceps",
    types=(
        ("ibge", "int"),
        ("gia", "int"),
        ("ddd", "int"),
        ("siafi", "int"),
        ("requestedAt", "timestamp"),
        ("ingestion_time", "timestamp"),
    ),
    keys=("cep",),
    newest_by=("requestedAt", "ingestion_time", "raw_input_file_name"),
    columns=POSTAL_COLUMNS + ("ingestion_time", "raw_input_file_name"),
    event_time="requestedAt",
)

# A feed made of expression texts alone: where prices stand between the lowest and highest of a year.
# Each bronze stage sees only the columns of the one before; silver columns follow in order.
QUOTE_RANGES = {
    "bronze": [
        [
            "symbol", "requestedAt", "page_id", "result_index",
            "try_cast(regularMarketPrice AS decimal(23,3)) AS price",
            "try_cast(fiftyTwoWeekLow AS decimal(23,3)) AS low",
            "try_cast(fiftyTwoWeekHigh AS decimal(23,3)) AS high",
        ],
        ["symbol", "requestedAt", "page_id", "result_index", "price", "price - low AS above_low", "high - low AS span"],
    ],
    "silver": [["range_position", "double(above_low) / nullif(double(span), 0)"]],
}

SILVER_SPECS = (POSTAL_CODES, INVESTORS, POSITIONS, QUOTES)
