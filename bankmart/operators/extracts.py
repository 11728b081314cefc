"""Analysis of the delivered loan change feed (numbered daily extracts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.timestamps import parse_utc_text
from bankmart.specs import LOANS_COLUMNS


def coerce_extract(extract: DataFrame) -> DataFrame:
    """The extract with ``created_at`` parsed to a UTC timestamp (NULL when unreadable)."""
    return extract.withColumn("created_at", parse_utc_text(F.col("created_at")))


def coerced_times(extract: DataFrame) -> DataFrame:
    """Delivered and parsed request time of every extract row."""
    return extract.select("id", "extract_seq", F.col("created_at").alias("created_at_text"),
                          parse_utc_text(F.col("created_at")).alias("created_at"))


def high_water_mark(target: DataFrame, column: str = "created_at"):
    """The greatest non-NULL mark of ``target`` as a lazy scalar column."""
    return target.select(F.max(column)).scalar()


def incremental_delta(loans: DataFrame, extract: DataFrame) -> DataFrame:
    """Extract rows strictly later than the loans' high-water mark (every copy kept).

    With no mark (no non-NULL time loaded) every row passes, NULL times included.
    """
    mark = high_water_mark(loans)
    rows = coerce_extract(extract)
    keep = F.when(mark.isNull(), F.lit(True)).otherwise(F.col("created_at") > mark)
    return rows.where(keep).select(*LOANS_COLUMNS, "extract_seq")


def duplicate_keys(extract: DataFrame, loans: DataFrame) -> DataFrame:
    """Keys delivered more than once within one extract, with sameness and target presence."""
    row = F.struct(*[F.col(c) for c in extract.columns])
    dups = (extract.where(F.col("id").isNotNull()).groupBy("extract_seq", "id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
            .where(F.col("copies") >= 2))
    known = loans.select("id", F.lit(True).alias("_known")).distinct()
    return (dups.join(known, "id", "left")
            .select("extract_seq", "id", "copies",
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
                    F.coalesce(F.col("_known"), F.lit(False)).alias("in_target")))


def change_summary(extract: DataFrame, loans: DataFrame) -> DataFrame:
    """Per extract: rows, keyless rows, unreadable times, known keys, re-sends, new keys,
    and rows passing the strict mark of the loaded loans."""
    mark = high_water_mark(loans)
    known = loans.select("id", F.lit(True).alias("_known")).distinct()
    first_seq = (extract.where(F.col("id").isNotNull()).groupBy("id")
                 .agg(F.min("extract_seq").alias("_first_seq")))
    rows = (coerce_extract(extract).select("id", "extract_seq", "created_at")
            .join(known, "id", "left").join(first_seq, "id", "left"))
    has_id = F.col("id").isNotNull()
    is_known = F.coalesce(F.col("_known"), F.lit(False))
    new_key = has_id & ~is_known & (F.col("_first_seq") == F.col("extract_seq"))
    return rows.groupBy("extract_seq").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~has_id).alias("null_keys"),
        F.count_if(F.col("created_at").isNull()).alias("bad_times"),
        F.count_if(has_id & is_known).alias("known_keys"),
        F.count_if(has_id & ~is_known & (F.col("_first_seq") < F.col("extract_seq")))
        .alias("resent_rows"),
        F.count_distinct(F.when(new_key, F.col("id"))).alias("new_keys"),
        F.count_if(F.coalesce(F.col("created_at") > mark, F.lit(False))).alias("passing_rows"))


def status_transitions(extract: DataFrame, loans: DataFrame) -> DataFrame:
    """Status changes the extracts deliver for loaded loans, counted per (from, to)."""
    current = loans.select("id", F.col("status").alias("from_status"))
    pairs = (extract.where(F.col("id").isNotNull())
             .select("id", F.col("status").alias("to_status"))
             .join(current, "id"))
    changed = pairs.where(~F.col("from_status").eqNullSafe(F.col("to_status")))
    return (changed.groupBy("from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_loans")))


def status_history(loans: DataFrame, extract: DataFrame) -> DataFrame:
    """Type-2 history of loan statuses: the loaded status as of batch 0, then each
    extract holding the loan; a version starts where the status changes.

    Within one extract the greatest status wins (NULL lowest). Each loan has at most
    one row per extract, so the per-loan window is small.
    """
    base = loans.select(F.col("id").alias("loan_id"), "status",
                        F.lit(0).cast("int").alias("seq"))
    known = loans.select(F.col("id").alias("loan_id"))
    delivered = (extract.where(F.col("id").isNotNull())
                 .groupBy(F.col("id").alias("loan_id"), F.col("extract_seq").alias("seq"))
                 .agg(F.max("status").alias("status"))
                 .join(known, "loan_id", "left_semi")
                 .select("loan_id", "status", F.col("seq").cast("int")))
    states = base.unionByName(delivered)
    order = Window.partitionBy("loan_id").orderBy("seq")
    prev = F.lag("status").over(order)
    starts = states.withColumn("_first", F.row_number().over(order) == 1).withColumn("_prev", prev)
    versions = starts.where(F.col("_first") | ~F.col("status").eqNullSafe(F.col("_prev")))
    return versions.select(
        "loan_id", "status", F.col("seq").alias("valid_from_seq"),
        F.lead("seq").over(order).alias("valid_to_seq"))
