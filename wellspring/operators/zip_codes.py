"""What the systems serving each five-digit ZIP code have detected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Values within this share of each other count as equal.
SAME = 1e-9


def repaired_zip_code(c: str = "ZIPCODE") -> Column:
    """The five-digit ZIP code behind a written one, or null.

    Surrounding white space and a ZIP+4 ending go, and leading zeros that a
    spreadsheet has dropped come back.
    """
    code = F.regexp_replace(F.regexp_replace(c, r"(?U)^\s+|\s+\z", ""), r"-[0-9]{4}\z", "")
    code = F.when(code.rlike(r"^[0-9]{1,4}\z"), F.lpad(code, 5, "0")).otherwise(code)
    return F.when(code.rlike(r"^[0-9]{5}\z"), code)


def zip_code_report(curated: DataFrame, zips: DataFrame) -> DataFrame:
    """Per ZIP code and contaminant: systems with results, systems with detections, and the highest detection.

    Results are reduced to one row per system and contaminant before ZIP codes
    are attached.  Of systems with the same highest value, the one with the
    smallest id is named.
    """
    served = zips.select("PWSID", repaired_zip_code().alias("ZipCode")).filter("PWSID IS NOT NULL AND ZipCode IS NOT NULL").distinct()
    systems = curated.groupBy("PWSID", "Contaminant").agg(F.max("Detected").alias("Detecting"), F.max("ValueUgL").alias("MaxUgL"))
    # one row per system serving the ZIP code: a group that stays small
    whole = Window.partitionBy("ZipCode", "Contaminant")
    rows = systems.join(served, "PWSID").withColumn("_highest", F.max("MaxUgL").over(whole))
    has_highest = F.col("MaxUgL") >= F.col("_highest") - F.abs("_highest") * F.lit(SAME)
    return rows.groupBy("ZipCode", "Contaminant").agg(
        F.count(F.lit(1)).alias("NumSystems"),
        F.sum("Detecting").cast("bigint").alias("NumDetectingSystems"),
        F.max("MaxUgL").alias("MaxUgL"),
        F.min(F.when(has_highest, F.col("PWSID"))).alias("MaxPWSID"),
    )
