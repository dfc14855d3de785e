"""Partner VIN lists: constraint checks with a quarantine of violating rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regstar import domain as d


def partner_row_ok(vin_max: int = d.PARTNER_VIN_MAX, text_max: int = d.PARTNER_TEXT_MAX) -> Column:
    """vin_partial present and at most vin_max characters; the other texts at most text_max."""
    vin = F.col("vin_partial")
    ok = vin.isNotNull() & (F.length(vin) <= vin_max)
    for c in ("campaign_id", "partner_make"):
        ok = ok & (F.col(c).isNull() | (F.length(F.col(c)) <= text_max))
    return ok


def split_partner_list(partner: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows unchanged, violating rows with a reason); repeated rows are kept."""
    cols = ["vin_partial", "campaign_id", "partner_make"]
    flagged = partner.select(*cols).withColumn("_ok", partner_row_ok())
    accepted = flagged.where(F.col("_ok")).select(*cols)
    vin = F.col("vin_partial")
    reason = (F.when(vin.isNull(), F.lit("NULL VIN_PARTIAL"))
               .when(F.length(vin) > d.PARTNER_VIN_MAX, F.lit("VIN_PARTIAL TOO LONG"))
               .otherwise(F.lit("TEXT TOO LONG")))
    rejected = flagged.where(~F.col("_ok")).select(*cols, reason.alias("rejection_reason"))
    return accepted, rejected


def write_partner_list(partner: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Write accepted rows to the partner table and violating rows to its quarantine."""
    accepted, rejected = split_partner_list(partner)
    accepted.write.mode("overwrite").parquet(accepted_path)
    rejected.write.mode("overwrite").parquet(quarantine_path)
