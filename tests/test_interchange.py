import datetime as dt

from pyspark.sql import functions as F

from mailyard.schemas import EMAILS, USERS
from mailyard.sources import interchange as C

# Made-up bodies that stress the CSV dialect.
BODIES = [
    'He said "yes", then left',
    "back\\slash \\n not a break",
    "two\nlines",
    "crlf\r\nline",
    "  outer spaces  ",
    "café",
    ",",
    '"',
    "",
    None,
]


def test_emails_round_trip(spark, scratch):
    rows = [
        (f"{i}", "a@corp.example", None, "", None, "Subj, with comma", dt.datetime(2001, 5, 14, 23, 39, 5),
         "A", None, None, None, body, i % 2 == 0, False, i, f"a/inbox/{i}.")
        for i, body in enumerate(BODIES)
    ]
    emails = spark.createDataFrame(rows, EMAILS)
    back = C.export_emails(emails, f"{scratch}/emails")
    expected = emails.select([F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in emails.dtypes])
    assert expected.exceptAll(back).isEmpty() and back.exceptAll(expected).isEmpty()
    assert back.count() == len(BODIES)


def test_users_round_trip_keeps_repeats(spark, scratch):
    rows = [("a@corp.example", "Lee, Ann", True), ("a@corp.example", "Lee, Ann", True), (" b@x.example", None, False)]
    users = spark.createDataFrame(rows, USERS)
    back = C.export_users(users, f"{scratch}/users")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_rows_are_compared_with_their_repeats_in_one_reading(spark):
    read = spark.sparkContext.accumulator(0)

    def table(*rows):
        def counted(batches):
            for batch in batches:
                read.add(batch.num_rows)
                yield batch

        return spark.createDataFrame(rows, "path string, body string, flag boolean").mapInArrow(counted, "path string, body string, flag boolean")

    # Made-up rows: a repeated one, an empty body and a row without values.
    a, b, empty, null, none = ("a", "x", True), ("a", "y", True), ("b", "", None), ("b", None, None), (None, None, None)
    assert C.rows_loaded_back(table(a, a, b, empty, none), table(b, a, null, a, none)) == 5
    assert read.value == 10
    for back in ([a, b], [a, a, a, b], [a, b, b], [a, a, ("a", "z", True)], []):
        assert C.rows_loaded_back(table(a, a, b), table(*back)) is None
    assert C.rows_loaded_back(table(), table()) == 0
