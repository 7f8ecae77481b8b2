"""The table of aging bands, which reports join for their limits and labels, agrees with the expressions that place installments."""

from pyspark.sql import functions as F

from loanfeed.operators.aging import aging_bands, band_of, label_of


def test_band_table_and_expressions_place_days_alike(spark):
    days = spark.createDataFrame([(d,) for d in (-5, 0, 1, 30, 31, 60, 61, 90, 91, 4000)] + [(None,)], "days int")
    placed = days.withColumn("band", band_of(F.col("days"))).withColumn("name", label_of(F.col("band")))
    joined = placed.join(F.broadcast(aging_bands(spark)), F.col("days").between(F.col("lower"), F.col("upper")), "left")
    rows = joined.collect()
    assert len(rows) == 11
    assert all((r["band"], r["name"]) == (r["band_id"], r["label"]) for r in rows)
    assert sum(r["band"] is None for r in rows) == 3
