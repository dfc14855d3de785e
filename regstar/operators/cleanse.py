"""Cleansing of flattened records into the stage table, with quarantine and accounting.

Input everywhere is the flattened record frame
(file_name, load_timestamp, record_index, record). The dedup key is the raw
vehicle id (slot 21, exact text). The winner of an id is its record with the
lowest record_index, then earliest load_timestamp, then smallest file_name.
Records are deduplicated before they are validated, so a later valid copy of an
invalid winner reaches neither table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regstar.functions.times import ntz

from regstar import domain as d
from regstar.functions.numbers import parse_double, parse_long
from regstar.functions.records import slot
from regstar.functions.text import blank_to_null, title_case

KEY_COLUMNS = ["file_name", "load_timestamp", "record_index"]
DEDUP_ORDER = ["record_index", "load_timestamp", "file_name"]

FIELD_COLUMNS = [
    "dol_vehicle_id", "vin_partial", "make", "model", "model_year", "ev_type_full",
    "cafv_eligibility", "electric_range_miles", "is_range_unknown", "base_msrp_usd",
    "is_msrp_unknown", "county", "city", "state_code", "zip_code", "is_wa_record",
    "legislative_district", "electric_utility", "census_tract_2020",
]

STAGE_COLUMNS = [
    "dol_vehicle_id", "vin_partial", "make", "model", "model_year", "ev_type_full",
    "cafv_eligibility", "electric_range_miles", "is_range_unknown", "base_msrp_usd",
    "is_msrp_unknown", "county", "city", "state_code", "zip_code", "is_wa_record",
    "vehicle_latitude", "vehicle_longitude", "legislative_district", "electric_utility",
    "census_tract_2020", "silver_load_ts", "bronze_row_hash", "source_file",
]


def _trimmed(rec: Column, i: int) -> Column:
    return F.trim(slot(rec, i))


def field_columns(rec: Column) -> dict[str, Column]:
    """Named, typed, standardized columns of one positional record."""
    make = F.upper(_trimmed(rec, d.SLOT_MAKE))
    model = F.upper(_trimmed(rec, d.SLOT_MODEL))
    state = F.upper(_trimmed(rec, d.SLOT_STATE))
    rng = parse_long(slot(rec, d.SLOT_RANGE))
    msrp = parse_double(slot(rec, d.SLOT_MSRP))
    return {
        "dol_vehicle_id": slot(rec, d.SLOT_VEHICLE_ID),
        "vin_partial": F.upper(_trimmed(rec, d.SLOT_VIN)),
        "make": F.coalesce(make, F.lit("UNKNOWN")),
        "model": F.coalesce(blank_to_null(model, "", "NONE"), F.lit("UNKNOWN")),
        "model_year": parse_long(slot(rec, d.SLOT_MODEL_YEAR)),
        "ev_type_full": slot(rec, d.SLOT_EV_TYPE),
        "cafv_eligibility": slot(rec, d.SLOT_CAFV),
        "electric_range_miles": rng,
        "is_range_unknown": F.coalesce(rng == 0, F.lit(True)),
        "base_msrp_usd": msrp,
        "is_msrp_unknown": F.coalesce(msrp == 0, F.lit(True)),
        "county": blank_to_null(title_case(_trimmed(rec, d.SLOT_COUNTY)), "None"),
        "city": title_case(_trimmed(rec, d.SLOT_CITY)),
        "state_code": state,
        "zip_code": _trimmed(rec, d.SLOT_ZIP),
        "is_wa_record": F.coalesce(state == d.HOME_STATE, F.lit(False)),
        "legislative_district": parse_long(slot(rec, d.SLOT_DISTRICT)),
        "electric_utility": blank_to_null(_trimmed(rec, d.SLOT_UTILITY), "None", ""),
        "census_tract_2020": blank_to_null(_trimmed(rec, d.SLOT_TRACT), "None"),
    }


def coordinate_columns(rec: Column) -> dict[str, Column]:
    """Longitude and latitude from the point text 'POINT (lon lat)'.

    'None' and NULL give NULLs; every 'POINT (' and ')' is removed and the rest is
    split on single spaces; each part is parsed as a number.
    """
    point = blank_to_null(slot(rec, d.SLOT_POINT), "None")
    bare = F.replace(F.replace(point, F.lit("POINT ("), F.lit("")), F.lit(")"), F.lit(""))
    return {
        "vehicle_longitude": parse_double(F.split_part(bare, F.lit(" "), F.lit(1))),
        "vehicle_latitude": parse_double(F.split_part(bare, F.lit(" "), F.lit(2))),
    }


def fingerprint_column(rec: Column) -> Column:
    """SHA-256 (hex) of the raw fingerprint slots joined by '|', NULL as ''."""
    parts = [F.coalesce(slot(rec, i), F.lit("")) for i in d.FINGERPRINT_SLOTS]
    return F.sha2(F.concat_ws(d.FINGERPRINT_SEPARATOR, *parts), 256)


def is_valid(rec: Column) -> Column:
    """A record is valid when its raw id, VIN and EV type slots are all non-NULL."""
    cond = None
    for i, _ in d.REJECTION_RULES:
        c = slot(rec, i).isNotNull()
        cond = c if cond is None else (cond & c)
    return cond


def extract_fields(flat: DataFrame) -> DataFrame:
    """Per flattened record: its keys and the standardized, typed fields."""
    cols = field_columns(F.col("record"))
    return flat.select(*KEY_COLUMNS, *[cols[c].alias(c) for c in FIELD_COLUMNS])


def extract_coordinates(flat: DataFrame) -> DataFrame:
    """Per flattened record: its keys and the parsed longitude and latitude."""
    cols = coordinate_columns(F.col("record"))
    return flat.select(*KEY_COLUMNS, cols["vehicle_longitude"].alias("vehicle_longitude"),
                       cols["vehicle_latitude"].alias("vehicle_latitude"))


def row_fingerprint(flat: DataFrame) -> DataFrame:
    """Per flattened record: its keys and the lineage hash."""
    return flat.select(*KEY_COLUMNS, fingerprint_column(F.col("record")).alias("bronze_row_hash"))


def with_raw_id(flat: DataFrame) -> DataFrame:
    return flat.withColumn("raw_id", slot(F.col("record"), d.SLOT_VEHICLE_ID))


def used_slots(rec: Column) -> Column:
    """The record with the export's system slots blanked and trailing unused slots cut.

    Slots before the VIN and after the tract are never read; dropping their text
    before the dedup shuffle shrinks it. Positions are kept, so every slot lookup
    (and NULL past the end of a short record) gives the same value.
    """
    first, last = d.SLOT_VIN, d.SLOT_TRACT
    kept = F.slice(rec, first + 1, last - first + 1)
    return F.when(rec.isNotNull(),
                  F.concat(F.array_repeat(F.lit(None).cast("string"), first), kept))


def dedup_winners(flat: DataFrame) -> DataFrame:
    """The winning record of every non-NULL raw vehicle id, valid or not.

    A row_number over the id with an equality filter lets Spark insert a partial
    per-partition group limit before the shuffle, so an id held by a third of the
    records still sends at most one row per map task.
    """
    keyed = with_raw_id(flat).where(F.col("raw_id").isNotNull()) \
        .withColumn("record", used_slots(F.col("record")))
    w = Window.partitionBy("raw_id").orderBy(*[F.col(c).asc() for c in DEDUP_ORDER])
    return (keyed.withColumn("_rn", F.row_number().over(w))
                 .where(F.col("_rn") == 1).drop("_rn"))


def stage_from_winners(winners: DataFrame, now) -> DataFrame:
    """Cleanse the valid winners into stage rows."""
    rec = F.col("record")
    fields = field_columns(rec)
    coords = coordinate_columns(rec)
    extra = {
        **coords,
        "silver_load_ts": ntz(now),
        "bronze_row_hash": fingerprint_column(rec),
        "source_file": F.col("file_name"),
    }
    allc = {**fields, **extra}
    return winners.where(is_valid(rec)).select(*[allc[c].alias(c) for c in STAGE_COLUMNS])


def bronze_to_stage(flat: DataFrame, now) -> DataFrame:
    """Stage table: one cleansed row per vehicle id whose winning record is valid."""
    return stage_from_winners(dedup_winners(flat), now)


def rejection_reason(rec: Column) -> Column:
    """First failed validation rule, or NULL for a valid record."""
    reason = None
    for i, label in reversed(d.REJECTION_RULES):
        cond = slot(rec, i).isNull()
        reason = F.when(cond, F.lit(label)) if reason is None else \
            F.when(cond, F.lit(label)).otherwise(reason)
    return reason


def rejected_records(flat: DataFrame, now) -> DataFrame:
    """Every invalid flattened record (duplicates and reloads included) with its reason."""
    rec = F.col("record")
    return (flat.select(slot(rec, d.SLOT_VEHICLE_ID).alias("dol_vehicle_id"),
                        rec.alias("raw_record"),
                        rejection_reason(rec).alias("rejection_reason"))
                .where(F.col("rejection_reason").isNotNull())
                .withColumn("rejected_at", ntz(now)))


def cleanse_summary(stage: DataFrame, rejected: DataFrame, started_at, ended_at) -> DataFrame:
    """Counts of one stage build, as one row, with status and run times.

    Both inputs are reduced to one partial row per partition, and the two one-row
    results are stacked and folded, so no join is needed.
    """
    stage_counts = stage.agg(
        F.count(F.lit(1)).alias("rows_inserted"),
        F.count_if(F.col("is_wa_record")).alias("wa_records"),
        F.count_if(~F.col("is_wa_record") | F.col("is_wa_record").isNull()).alias("non_wa_records"),
        F.count_if(F.col("is_range_unknown")).alias("range_unknown"),
        F.count_if(F.col("is_msrp_unknown")).alias("msrp_unknown"))
    rejected_counts = rejected.agg(F.count(F.lit(1)).alias("rows_rejected"))
    both = stage_counts.unionByName(rejected_counts, allowMissingColumns=True)
    names = ["rows_inserted", "rows_rejected", "wa_records", "non_wa_records",
             "range_unknown", "msrp_unknown"]
    return both.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in names]) \
        .select(*names,
                F.lit(d.STATUS_SUCCESS).alias("status"),
                ntz(started_at).alias("started_at"),
                ntz(ended_at).alias("ended_at"))


def summary_object(summary: DataFrame) -> DataFrame:
    """The cleanse summary as one JSON object string (what a procedure call returns)."""
    return summary.select(F.to_json(F.struct(*summary.columns)).alias("summary"))


def id_groups(flat: DataFrame) -> DataFrame:
    """Per non-NULL raw vehicle id: copies, files, winner and valid-copy counts.

    One aggregation: the winner is the minimum of (record_index, load_timestamp,
    file_name, validity), which Spark combines per partition before the shuffle.
    """
    keyed = with_raw_id(flat).where(F.col("raw_id").isNotNull()) \
        .withColumn("_valid", is_valid(F.col("record")))
    agg = keyed.groupBy("raw_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("file_name").alias("files"),
        F.count_if("_valid").alias("valid_copies"),
        F.min(F.struct(*[F.col(c) for c in DEDUP_ORDER], F.col("_valid").alias("valid")))
         .alias("w"))
    return agg.select(
        F.col("raw_id").alias("dol_vehicle_id"),
        "copies", "files", "valid_copies",
        F.col("w.file_name").alias("kept_file"),
        F.col("w.record_index").alias("kept_index"),
        F.col("w.valid").alias("winner_valid"))


def duplicate_vehicle_report(flat: DataFrame) -> DataFrame:
    """Vehicle ids held by two or more records, and how many valid copies the dedup dropped."""
    g = id_groups(flat).where(F.col("copies") >= 2)
    return g.select(
        "dol_vehicle_id",
        F.col("copies").cast("bigint").alias("copies"),
        F.col("files").cast("bigint").alias("files"),
        "kept_file",
        F.col("kept_index").cast("bigint").alias("kept_index"),
        "winner_valid",
        (F.col("valid_copies") - F.col("winner_valid").cast("bigint")).cast("bigint")
        .alias("lost_valid"))


def stage_row_accounting(flat: DataFrame) -> DataFrame:
    """Check that stage rows + rejected rows + valid dedup losers equal the input.

    Stage rows are ids with a valid winner; rejected rows are invalid records;
    valid losers are valid records that did not win their id. Computed from the
    per-id groups and one pass over the records, then folded into one row.
    """
    per_record = flat.agg(
        F.count(F.lit(1)).alias("input_records"),
        F.count_if(~is_valid(F.col("record"))).alias("rejected_rows"))
    groups = id_groups(flat).agg(
        F.count_if("winner_valid").alias("stage_rows"),
        F.sum(F.col("valid_copies") - F.col("winner_valid").cast("bigint")).alias("valid_losers"),
        F.sum(F.when(~F.col("winner_valid"), F.col("valid_copies")).otherwise(0))
         .alias("lost_to_invalid_winner"))
    both = per_record.unionByName(groups, allowMissingColumns=True)
    names = ["input_records", "stage_rows", "rejected_rows", "valid_losers",
             "lost_to_invalid_winner"]
    folded = both.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in names])
    return folded.withColumn(
        "balanced",
        F.col("input_records") == F.col("stage_rows") + F.col("rejected_rows") + F.col("valid_losers"))
