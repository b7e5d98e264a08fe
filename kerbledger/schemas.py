"""Schemas for each storage layer, with columns in the order they are written."""

from collections.abc import Mapping

# Raw exports. In the CSV files, column names are uppercase and IDs are strings.
BRONZE_SCHEMA = {
    "park_code": "bigint",
    "park_name": "string",
    "meter_desc": "string",
    "address": "string",
    "user_number": "bigint",
    "end_date": "string",
    "free_duration": "string",
    "currency": "string",
    "server_date": "string",
    "meter_date": "string",
    "meter_code": "bigint",
    "amount": "string",
    "payment_mean": "string",
    "total_duration": "string",
    "paid_duration": "string",
    "system_id": "bigint",
    "printed_id": "bigint",
    "zone_desc": "string",
    "circuit_desc": "string",
    "origin": "string",
    "card_trans_id": "string",
}
BRONZE_HEADERS = tuple(name.upper() for name in BRONZE_SCHEMA)

# Standardized payments. Timestamps remain the raw strings sent by the terminals.
SILVER_SCHEMA = {
    "payment_mean": "string",
    "origin": "string",
    "server_time": "string",
    "terminal_date": "string",
    "terminal_code": "bigint",
    "amount": "double",
    "total_duration": "string",
    "paid_duration": "string",
    "total_duration_in_mins": "bigint",
    "paid_duration_in_mins": "bigint",
    "system_id": "bigint",
    "printed_id": "bigint",
    "zone_desc": "string",
    "circuit_desc": "string",
    "park_code": "bigint",
    "park": "string",
    "terminal_description": "string",
    "address": "string",
    "type": "string",
    "user_type": "bigint",
    "end_date": "string",
    "free_duration": "int",
    "currency": "string",
    "banking_id": "string",
    "product_name": "string",
    "user_name": "string",
}

# Silver columns that no export populates.
PLACEHOLDER_COLUMNS = ("type", "product_name", "user_name")

# Composite keys: terminal codes repeat across parks, and system IDs can collide across terminals.
TERMINAL_ID_COLUMNS = ("park_code", "terminal_code")
PAYMENT_ID_COLUMNS = ("system_id", *TERMINAL_ID_COLUMNS)

# Column headers used in the Silver exports sent to towns.
BUSINESS_LABELS = {
    "payment_mean": "Payment Mean",
    "origin": "Origin",
    "server_time": "Server Time",
    "terminal_date": "Terminal Date",
    "terminal_code": "Terminal Code",
    "amount": "Amount",
    "total_duration": "Total Duration",
    "paid_duration": "Paid Duration",
    "total_duration_in_mins": "Total Duration in mins",
    "paid_duration_in_mins": "Paid Duration in mins",
    "system_id": "System ID",
    "printed_id": "Printed ID",
    "zone_desc": "Zone Desc",
    "circuit_desc": "Circuit Desc",
    "park_code": "Park Code",
    "park": "Park",
    "terminal_description": "Terminal Description",
    "address": "Address",
    "type": "Type",
    "user_type": "User Type:",
    "end_date": "End Date",
    "free_duration": "Free Duration:",
    "currency": "Currency",
    "banking_id": "Banking id",
    "product_name": "Product Name",
    "user_name": "User Name",
}

# Weekly report schema and the column headers used when publishing it.
GOLD_SCHEMA = {
    "park": "string",
    "total_revenue": "double",
    "total_transactions": "bigint",
    "avg_transaction_value": "double",
    "avg_paid_duration_mins": "double",
    "card_transactions": "bigint",
    "coin_transactions": "bigint",
}
GOLD_LABELS = {
    "park": "park",
    "total_revenue": "Total Revenue (EUR)",
    "total_transactions": "Total Transactions",
    "avg_transaction_value": "Avg Transaction Value (EUR)",
    "avg_paid_duration_mins": "Avg Paid Duration (mins)",
    "card_transactions": "Card Transactions",
    "coin_transactions": "Coin Transactions",
}

# Uploaded CSV files, one row per file with its full content.
UPLOADS_SCHEMA = {
    "file_path": "string",
    "uploaded_at": "timestamp_ntz",
    "content": "string",
}

# Payment methods counted in reports, as they appear in Silver.
COINS = "Coins"
CARD = "Card"
PAYMENT_METHODS = (COINS, CARD)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
