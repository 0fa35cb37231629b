from pyspark.sql import functions as F
from rows import raw_frame

from tillstar.functions.money import exact_mean, exact_quotient, ratio, round_half_even, round_half_up
from tillstar.operators.clean import parse_sales
from tillstar.plans.audits import corrections_impact


def test_quotients_are_rounded_once(spark):
    row = spark.range(1000).select(F.when(F.col("id") == 0, 4.9999).otherwise(0.0).alias("x")).agg(
        exact_mean(F.col("x")).alias("m")).select(round_half_up(F.col("m")).alias("up"),
                                                  round_half_even(F.col("m")).alias("even")).first()
    assert tuple(row) == (0.0, 0.0)
    daily = exact_quotient(F.lit("537216.6799").cast("decimal(38,4)"), F.lit(728))
    assert spark.range(1).select(round_half_up(daily)).first()[0] == 737.93
    assert spark.range(1).select(ratio(F.lit(-6), F.lit(7)), ratio(F.lit(1), F.lit(0))).first()[:] == (-6 / 7, None)


def test_a_resent_receipt_changes_its_first_day(spark):
    rows = [dict(invoice_id="A-1", total="10.00", date="3/1/2024"), dict(invoice_id="A-2", total="7", date="3/1/2024")]
    sent = raw_frame(spark, rows, source_file="pos/t.csv")
    again = raw_frame(spark, [rows[0] | dict(total="12.505", date="3/2/2024")], source_file="pos/corrections_1.csv")
    found = corrections_impact(parse_sales(sent.unionByName(again).unionByName(again))).collect()
    assert [tuple(r)[1:] for r in found] == [(1, 10.0, 12.51, 2.51)] and str(found[0].date) == "2024-03-01"
