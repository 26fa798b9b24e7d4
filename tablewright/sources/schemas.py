"""Declared schemas for the raw inputs and the JSON bodies they carry.

Reads always pass a schema: inference costs a pass over the data, and a
narrow schema lets the Parquet and JSON readers skip what no job needs.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# -- credit -----------------------------------------------------------------

ACCOUNT_USER = _struct(
    ("id", _L),
    ("employmentStatus", _S),
    ("bankName", _S),
    ("residentialStatus", _S),
    ("dateOfBirth", _S),
    ("name", _struct(("firstName", _S), ("lastName", _S), ("format", _S))),
    ("salary", _struct(("amount", _L), ("type", _S), ("currency", _S))),
    ("idDocuments", T.ArrayType(_struct(("type", _S), ("value", _S)))),
    (
        "addressHistory",
        T.ArrayType(
            _struct(
                ("id", _L),
                ("country", _S),
                (
                    "structured",
                    _struct(
                        ("format", _S),
                        ("postcode", _S),
                        ("buildingName", _S),
                        ("county", _S),
                        ("street", _S),
                        ("town", _S),
                    ),
                ),
            )
        ),
    ),
)

# Only account.user is read: the other children of account (login history,
# marketing preferences, the legacy blob) are never used and can be large.
ACCOUNTS = _struct(
    ("uuid", _S),
    ("marketId", _S),
    ("schemaVersion", _S),
    ("accountId", _L),
    ("createdTimestamp", _L),
    ("updatedTimestamp", _L),
    ("deletedTimestamp", _L),
    ("account", _struct(("user", ACCOUNT_USER))),
)

CREDIT_REPORTS = _struct(("file_path", _S), ("body", _S))

# The parts of a report body any job reads. Report sections that no job
# needs (Accounts, Addresses, Defaults, Detect, Employers, Enquiry, InputData,
# Judgements, ReturnData, Session, SubscriberInfo, Telephones) are left out of
# the schema, so the JSON parser skips them instead of materialising them.
# Numbers arrive as digit strings; a string field also keeps a JSON number
# as its text, so both spellings survive the parse.
REPORT_BANK_TOTALS = _struct(
    ("Total_number_of_Bank_Active_accounts_", _S),
    ("Total_outstanding_balance_on_Bank_active_accounts", _S),
)
REPORT_BODY = _struct(
    ("account-id", _S),
    ("pulled-timestamp", _S),
    ("user-uuid", _S),
    (
        "report",
        _struct(
            ("ScoreBlock", _struct(("Delphi", T.ArrayType(_struct(("Score", _S), ("ScoreName", _S), ("ScoreBand", _S)))))),
            (
                "Summary",
                _struct(("Payment_Profiles", _struct(("CPA", _struct(("Bank", REPORT_BANK_TOTALS)))))),
            ),
        ),
    ),
)

# -- bars -------------------------------------------------------------------

BAR_INVENTORY = _struct(("glass_type", _S), ("stock", _S), ("bar", _S))

BAR_TRANSACTIONS = _struct(
    ("bar", _S),
    ("row_index", _L),
    ("datetime", _S),
    ("drink", _S),
    ("price", _D),
    ("received_at", _TS),
)

DRINK_LOOKUP = _struct(
    ("search_kind", _S),
    ("search_term", _S),
    ("fetched_at", _TS),
    ("status", _L),
    ("body", _S),
)

CATALOG_DRINK = _struct(
    ("idDrink", _S),
    ("strDrink", _S),
    ("strCategory", _S),
    ("strAlcoholic", _S),
    ("strGlass", _S),
)

LOOKUP_BODY = _struct(("drinks", T.ArrayType(CATALOG_DRINK)))

# -- trips ------------------------------------------------------------------

TRIPS = _struct(
    ("id", _S),
    ("vendor_id", _L),
    ("pickup_datetime", _S),
    ("dropoff_datetime", _S),
    ("passenger_count", _L),
    ("pickup_longitude", _D),
    ("pickup_latitude", _D),
    ("dropoff_longitude", _D),
    ("dropoff_latitude", _D),
    ("store_and_fwd_flag", _S),
    ("trip_duration", _L),
)

# Declared schema per table name, for readers that take a table name.
TABLE_SCHEMAS = {
    "accounts": ACCOUNTS,
    "credit_reports": CREDIT_REPORTS,
    "bar_inventory": BAR_INVENTORY,
    "bar_transactions": BAR_TRANSACTIONS,
    "drink_lookup": DRINK_LOOKUP,
    "trips": TRIPS,
}
