"""Table layouts of the mail warehouse.

Every stage binds columns by name and position to these types, so a CSV
interchange file, a landing table and a curated table always agree.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 columns of the emails table, in table order.
EMAIL_COLUMNS = [
    "message_id",
    "sender",
    "recipients",
    "copied_recipients",
    "blind_copied_recipients",
    "subject",
    "date",
    "sender_name",
    "recipient_names",
    "copied_names",
    "blind_copied_names",
    "body",
    "is_forwarded",
    "is_chain",
    "chain_count",
    "source_folder",
]

EMAILS = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("recipients", T.StringType()),
        T.StructField("copied_recipients", T.StringType()),
        T.StructField("blind_copied_recipients", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("sender_name", T.StringType()),
        T.StructField("recipient_names", T.StringType()),
        T.StructField("copied_names", T.StringType()),
        T.StructField("blind_copied_names", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("is_forwarded", T.BooleanType()),
        T.StructField("is_chain", T.BooleanType()),
        T.StructField("chain_count", T.IntegerType()),
        T.StructField("source_folder", T.StringType()),
    ]
)

# Columns that the warehouse requires to be non-NULL.
EMAILS_REQUIRED = [
    "message_id",
    "sender",
    "date",
    "is_forwarded",
    "is_chain",
    "chain_count",
    "source_folder",
]

USER_COLUMNS = ["email_address", "user_name", "is_employee"]

USERS = T.StructType(
    [
        T.StructField("email_address", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("is_employee", T.BooleanType()),
    ]
)

USERS_REQUIRED = ["email_address", "is_employee"]

# Whitespace that Python's str.strip() removes from ASCII text: space, tab,
# line feed, carriage return, vertical tab and form feed.
STRIP_CHARS = " \t\n\r\x0b\x0c"

# The internal domain of the sample corpus; every job takes it as a parameter.
DEFAULT_DOMAIN = "corp.example"
