"""Column names, header spellings and schemas of the stock lake.

Schemas and header aliases are data: every job looks them up here instead of
hard-coding renames, so a new spelling of a header is one line in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landed daily bars (the lake's snake_case form of a per-stock price file).
BAR_COLUMNS = [
    "symbol", "series", "trade_date", "prev_close", "open", "high", "low", "last",
    "close", "vwap", "volume", "turnover", "trades", "deliverable_volume",
    "pct_deliverable", "source_file", "landed_at",
]

BAR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("series", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("prev_close", T.DoubleType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("last", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("vwap", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("turnover", T.DoubleType()),
    T.StructField("trades", T.LongType()),
    T.StructField("deliverable_volume", T.LongType()),
    T.StructField("pct_deliverable", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

# Price columns compared, in this order, to break ties between bars of one day.
BAR_VALUE_COLUMNS = [
    "series", "prev_close", "open", "high", "low", "last", "close", "vwap",
    "volume", "turnover", "trades", "deliverable_volume", "pct_deliverable",
]

# Canonical names of a price file, in file order.
PRICE_COLUMNS = [
    "Date", "Symbol", "Series", "PrevClose", "Open", "High", "Low", "Last", "Close",
    "VWAP", "Volume", "Turnover", "Trades", "DeliverableVolume", "PercentDeliverable",
]

# Wide price schema: exact types, Date a real date.
WIDE_PRICE_TYPES = {
    "Date": T.DateType(),
    "Symbol": T.StringType(),
    "Series": T.StringType(),
    "PrevClose": T.DoubleType(),
    "Open": T.DoubleType(),
    "High": T.DoubleType(),
    "Low": T.DoubleType(),
    "Last": T.DoubleType(),
    "Close": T.DoubleType(),
    "VWAP": T.DoubleType(),
    "Volume": T.LongType(),
    "Turnover": T.DoubleType(),
    "Trades": T.LongType(),
    "DeliverableVolume": T.LongType(),
    "PercentDeliverable": T.DoubleType(),
}

# Canonical price name -> lake bar column.
PRICE_TO_BAR = {
    "Date": "trade_date", "Symbol": "symbol", "Series": "series",
    "PrevClose": "prev_close", "Open": "open", "High": "high", "Low": "low",
    "Last": "last", "Close": "close", "VWAP": "vwap", "Volume": "volume",
    "Turnover": "turnover", "Trades": "trades",
    "DeliverableVolume": "deliverable_volume", "PercentDeliverable": "pct_deliverable",
}

# Known raw spellings of price and metadata headers and the canonical name
# each one stands for. Names not listed here are kept as they are.
HEADER_ALIASES = {
    "Prev Close": "PrevClose",
    "Prev_Close": "PrevClose",
    "PrevClose": "PrevClose",
    "Deliverable Volume": "DeliverableVolume",
    "Deliverable_Volume": "DeliverableVolume",
    "%Deliverble": "PercentDeliverable",
    "%Deliverable": "PercentDeliverable",
    "_Deliverable": "PercentDeliverable",
    "PercentDeliverable": "PercentDeliverable",
    "Company Name": "CompanyName",
    "ISIN Code": "ISINCode",
}

# Expected stored types of a price file, as an Arrow-based CSV reader names them.
EXPECTED_PRICE_TYPES = [
    ("Date", "date32"), ("Symbol", "string"), ("Series", "string"),
    ("PrevClose", "double"), ("Open", "double"), ("High", "double"),
    ("Low", "double"), ("Last", "double"), ("Close", "double"), ("VWAP", "double"),
    ("Volume", "int64"), ("Turnover", "double"), ("Trades", "int64"),
    ("DeliverableVolume", "int64"), ("PercentDeliverable", "double"),
]

# Published table, compact profile: the 19 columns and their narrow types.
COMPACT_COLUMNS = [
    ("Row_number", "int"), ("Year", "int"),
    ("Symbol", "string"), ("CompanyName", "string"), ("Industry", "string"),
    ("ISINCode", "string"), ("Series", "string"),
    ("PrevClose", "float"), ("Open", "float"), ("High", "float"), ("Low", "float"),
    ("Last", "float"), ("Close", "float"), ("VWAP", "float"),
    ("Volume", "int"),
    ("Turnover", "float"), ("Trades", "float"), ("DeliverableVolume", "float"),
    ("PercentDeliverable", "float"),
]

# Published table, wide profile: exact types plus the trading date.
WIDE_COLUMNS = [
    ("Row_number", "int"), ("Year", "int"),
    ("Symbol", "string"), ("CompanyName", "string"), ("Industry", "string"),
    ("ISINCode", "string"), ("Series", "string"),
    ("PrevClose", "double"), ("Open", "double"), ("High", "double"), ("Low", "double"),
    ("Last", "double"), ("Close", "double"), ("VWAP", "double"),
    ("Volume", "bigint"),
    ("Turnover", "double"), ("Trades", "double"), ("DeliverableVolume", "double"),
    ("PercentDeliverable", "double"),
    ("Date", "date"),
]

# Company metadata columns carried into the published table.
COMPANY_COLUMNS = {"company_name": "CompanyName", "industry": "Industry", "isin_code": "ISINCode"}

CASE_SCHEMA = T.StructType([
    T.StructField("region_code", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("confirmed", T.LongType()),
    T.StructField("deaths", T.LongType()),
    T.StructField("recovered", T.LongType()),
    T.StructField("active", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

SALARY_SCHEMA = T.StructType([
    T.StructField("survey_year", T.LongType()),
    T.StructField("seniority", T.StringType()),
    T.StructField("contract_type", T.StringType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("salary_amount", T.LongType()),
    T.StructField("currency", T.StringType()),
    T.StructField("salary_usd", T.LongType()),
    T.StructField("residence", T.StringType()),
    T.StructField("remote_share", T.LongType()),
    T.StructField("employer_location", T.StringType()),
    T.StructField("employer_size", T.StringType()),
])
