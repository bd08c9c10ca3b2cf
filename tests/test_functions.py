import datetime as dt

from pyspark.sql import functions as F
from xmlshred.functions.masking import mask_identifier

# raw value -> (parsed date, valid, displayed)
DATES = {
    "29022020": (dt.date(2020, 2, 29), True, "29-02-2020"),
    "01-02-2020": (dt.date(2020, 2, 1), True, None),
    "01/02/2020": (dt.date(2020, 2, 1), True, None),
    "01.02.2020": (dt.date(2020, 2, 1), True, None),
    "01 02 2020": (dt.date(2020, 2, 1), True, None),
    "31022020": (None, False, "31-02-2020"),
    "00000000": (None, False, "00-00-0000"),
    "01010000": (None, False, "01-01-0000"),
    "2020-02-01": (None, False, None),
    "1-2-2020": (None, False, None),
    "": (None, False, None),
    "12345678\n": (None, False, None),
    None: (None, None, None),
}


def test_mask(spark):
    cases = {"0000001234": "********34", "12": "**", "1": "*", "": "", None: None,
             "010203-1234": "*********34", "ææøå": "**øå"}
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r.raw: r.m for r in df.select("raw", mask_identifier("raw").alias("m")).collect()}
    assert got == cases
