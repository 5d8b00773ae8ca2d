from pyspark.sql import functions as F

from mailyard.operators import directory as U


def test_internal_addresses_contain_the_domain_anywhere(spark):
    # Made-up addresses.
    expected = {"a@corp.example": True, "A@CORP.Example": True, "x@notcorp.example.org": True, "a@mail.corp.example": True, "corp@example.org": False, "": False}
    rows = spark.createDataFrame([(a,) for a in expected], "address string")
    assert {r[0]: r[1] for r in rows.select("address", U.employee_flag(F.col("address"))).collect()} == expected
    assert rows.where(U.employee_flag(F.col("address"), "example.org")).count() == 2
