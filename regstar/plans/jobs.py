"""Named jobs: each takes a Spark session and a data folder and returns a DataFrame.

The folder holds the bronze tables as Parquet (``ev_documents``, ``ev_records``,
``partner_vins``, ``chat_questions``, ``landing_files``). Each job builds only the
part of the pipeline it needs; Spark plans the whole lineage at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regstar import domain as d
from regstar.functions.times import run_time
from regstar.operators import (charging, cleanse, history, masters, metrics, overlap, quality, ranges, recalls, routing,
                               serving, summaries, vin_repair)
from regstar.plans import publish
from regstar.plans.audit import AuditLog
from regstar.plans.batch import Pipeline
from regstar.plans.build import BatchBuild
from regstar.sources import bronze, landing, tables, workspace


def _p(spark: SparkSession, folder: str) -> Pipeline:
    return Pipeline.from_folder(spark, folder)


def _stored(spark: SparkSession, folder: str, *steps: str) -> Pipeline:
    """A pipeline whose named steps are written first, as several later ones read them."""
    return _p(spark, folder).store(workspace.new_workspace(spark, "steps"), steps)


# bronze
def flatten_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of every bronze row, with its position and load."""
    return _p(spark, folder).flat


def column_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Declared columns of every bronze row by position."""
    return bronze.column_catalog(tables.documents(spark, folder))


def preview_records(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """First n records of every bronze row."""
    return bronze.preview_records(_p(spark, folder).flat, n)


def peek_fields(spark: SparkSession, folder: str, index: int = 0) -> DataFrame:
    """Five raw identifying slots of one record position in every bronze row."""
    return bronze.peek_fields(_p(spark, folder).flat, index)


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Document count, dataset name, largest record count and latest load."""
    return bronze.load_summary(tables.documents(spark, folder), tables.records(spark, folder))


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One audit row per bronze row with its record count, appended to the audit table."""
    return BatchBuild(spark, folder).load_audit()


def bronze_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The six bronze checks as PASS/FAIL rows."""
    return quality.bronze_quality_report(tables.documents(spark, folder),
                                         tables.records(spark, folder), run_time())


def list_landed_files(spark: SparkSession, folder: str,
                      pattern: str = d.LANDING_PATTERN) -> DataFrame:
    """Listed landing files whose name matches a LIKE pattern, ignoring case."""
    return landing.match_listing(tables.read_table(spark, folder, tables.LANDING_FILES), pattern)


def landing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Exports never loaded, loaded repeatedly, or no longer in the landing folder."""
    return landing.landing_reconciliation(tables.read_table(spark, folder, tables.LANDING_FILES),
                                          tables.documents(spark, folder))


# cleansing
def extract_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Standardized, typed fields of every flattened record."""
    return cleanse.extract_fields(_p(spark, folder).flat)


def extract_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Longitude and latitude of every flattened record."""
    return cleanse.extract_coordinates(_p(spark, folder).flat)


def row_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Lineage hash of every flattened record."""
    return cleanse.row_fingerprint(_p(spark, folder).flat)


def bronze_to_stage(spark: SparkSession, folder: str) -> DataFrame:
    """The stage table: one cleansed row per vehicle id with a valid winning record.

    Refreshes the stage and quarantine tables (and the run's cleanse summary) and
    returns the stored stage.
    """
    b = BatchBuild(spark, folder)
    b.build_stage()
    return b.read("stage")


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every invalid flattened record with the first failed rule, from the refreshed quarantine."""
    b = BatchBuild(spark, folder)
    b.build_stage()
    return b.read("rejected")


def cleanse_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of one stage build with status and run times."""
    return BatchBuild(spark, folder).build_stage()


def duplicate_vehicle_report(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle ids held by several records and what the dedup dropped."""
    return cleanse.duplicate_vehicle_report(_p(spark, folder).flat)


def stage_row_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Stage + rejected + valid dedup losers against the input count."""
    return cleanse.stage_row_accounting(_p(spark, folder).flat)


def vehicle_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each vehicle's attributes with the time it was valid."""
    return history.vehicle_history(_p(spark, folder).flat)


def estimate_unknown_range(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated range of vehicles whose range was never researched, and of held-out ones."""
    return ranges.estimate_unknown_range(_stored(spark, folder, "stage").stage)


# masters and silver
def master_make_model(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw make and model pairs with ids; a full refresh of the master table."""
    b = BatchBuild(spark, folder)
    b.build_masters()
    return b.read("master_make_model")


def master_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw locations with ids; a full refresh of the master table."""
    b = BatchBuild(spark, folder)
    b.build_masters()
    return b.read("master_geography")


def master_ev_type(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw EV type and eligibility pairs with ids; a full refresh of the master table."""
    b = BatchBuild(spark, folder)
    b.build_masters()
    return b.read("master_ev_type")


def master_utility(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw utility strings with ids; a full refresh of the master table."""
    b = BatchBuild(spark, folder)
    b.build_masters()
    return b.read("master_utility")


def master_table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each refreshed master."""
    b = BatchBuild(spark, folder)
    b.build_masters()
    return masters.master_table_counts({n: b.read(n) for n in b.p.masters})


def silver_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Stage rows enriched with the four master ids; written, then tested."""
    b = BatchBuild(spark, folder)
    b.build_silver()
    return b.read("silver")


def silver_quality_tests(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve silver tests, run after silver and the masters are written."""
    return BatchBuild(spark, folder).build_silver()


# gold
def dim_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle dimension."""
    return _stored(spark, folder, "stage").dim_vehicle


def dim_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Geography dimension with region groups."""
    return _stored(spark, folder, "stage").dim_geography


def dim_utility(spark: SparkSession, folder: str) -> DataFrame:
    """Utility dimension."""
    return _stored(spark, folder, "stage").dim_utility


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Model-year calendar dimension."""
    return _p(spark, folder).dim_date


def fact_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """The registration fact, written with its dimensions and marts, then tested."""
    b = BatchBuild(spark, folder)
    b.build_gold()
    return b.read("fact")


def agg_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Growth mart."""
    return _p(spark, folder).mart("agg_yoy_growth")


def agg_regional_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Regional adoption mart."""
    return _p(spark, folder).mart("agg_regional_adoption")


def agg_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Market-share mart."""
    return _p(spark, folder).mart("agg_market_share")


def agg_cafv_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Eligibility mart."""
    return _p(spark, folder).mart("agg_cafv_eligibility")


def agg_model_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Model-trend mart."""
    return _p(spark, folder).mart("agg_model_trends")


def gold_quality_tests(spark: SparkSession, folder: str) -> DataFrame:
    """The declared gold tests, run on the gold tables as written.

    The dimensions, fact and marts are written first (as a refresh would publish
    them), so each check scans a stored table instead of recomputing the lineage.
    """
    return BatchBuild(spark, folder).build_gold()


def range_positive_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with a known but missing or non-positive range."""
    return quality.range_positive_violations(_stored(spark, folder, "stage").fact)


# serving
def yoy_growth_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Year-by-type growth trend."""
    return serving.yoy_growth_trend(_p(spark, folder).mart("agg_yoy_growth"))


def regional_adoption(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top counties with share of all in-state registrations."""
    return serving.regional_adoption(_p(spark, folder).mart("agg_regional_adoption"), k)


def bev_vs_phev_penetration(spark: SparkSession, folder: str) -> DataFrame:
    """Total and share per short EV type."""
    return serving.bev_vs_phev_penetration(_p(spark, folder).mart("agg_market_share"))


def tesla_vs_others(spark: SparkSession, folder: str, state: str = d.HOME_STATE) -> DataFrame:
    """Tesla against all other makers in one state."""
    return serving.tesla_vs_others(_p(spark, folder).mart("agg_market_share"), state)


def cafv_eligibility_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Eligibility mart, largest first."""
    return serving.cafv_eligibility_breakdown(_p(spark, folder).mart("agg_cafv_eligibility"))


def trending_models(spark: SparkSession, folder: str, year: int = 2022, k: int = 10) -> DataFrame:
    """Top-ranked models of one year."""
    return serving.trending_models(_p(spark, folder).mart("agg_model_trends"), year, k)


def total_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One-row overview of the fact."""
    return serving.total_overview(_p(spark, folder).star)


def total_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Fact row count."""
    return serving.total_vehicles(_p(spark, folder).star)


def recent_growth(spark: SparkSession, folder: str, since: int = 2020) -> DataFrame:
    """Growth from a model year on."""
    return serving.recent_growth(_p(spark, folder).mart("agg_yoy_growth"), since)


def top_makes(spark: SparkSession, folder: str, state: str = d.HOME_STATE, k: int = 5) -> DataFrame:
    """Top makes of a state with their mean share percent."""
    return serving.top_makes(_p(spark, folder).mart("agg_market_share"), state, k)


def top_counties(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top counties by registrations."""
    return serving.top_counties(_p(spark, folder).mart("agg_regional_adoption"), k)


# metrics
def star_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The three fact measures by region group, era and short EV type."""
    p = _p(spark, folder)
    star = p.star.join(p.dim_date.select("date_key", "era"), "date_key", "left")
    return metrics.star_metrics(star, ["region_group", "era", "ev_type_short"])


def metrics_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The three fact measures for every value of every star-schema dimension."""
    p = _stored(spark, folder, "stage", "dim_vehicle", "dim_geography", "dim_utility", "fact")
    return metrics.metrics_by_dimension(p.fact, p.dim_vehicle, p.dim_geography, p.dim_date)


def mart_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The regional mart re-aggregated by region group."""
    return metrics.mart_metrics(_p(spark, folder).mart("agg_regional_adoption"),
                                "agg_regional_adoption", ["region_group"])


def range_price_by_make(spark: SparkSession, folder: str) -> DataFrame:
    """Mean known range and price per make."""
    return metrics.range_price_by_make(_p(spark, folder).star)


# questions
def route_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Intent of every chat question."""
    return routing.route_questions(tables.read_table(spark, folder, tables.CHAT_QUESTIONS))


def answer_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Every chat question with the rows of the canned query it is routed to."""
    p = _stored(spark, folder, "stage")
    share = p.mart("agg_market_share")
    answers = {"yoy_growth": serving.yoy_growth_trend(p.mart("agg_yoy_growth")),
               "bev_vs_phev": serving.bev_vs_phev_penetration(share),
               "tesla_market_share": serving.tesla_vs_others(share, d.HOME_STATE),
               "cafv_eligibility": serving.cafv_eligibility_breakdown(p.mart("agg_cafv_eligibility")),
               "regional_adoption": serving.regional_adoption(p.mart("agg_regional_adoption"), 10),
               "trending_models": serving.trending_models(p.mart("agg_model_trends"), 2022, 10),
               "total_overview": serving.total_overview(p.star)}
    return routing.answer_questions(tables.read_table(spark, folder, tables.CHAT_QUESTIONS), answers)


def intent_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Routed questions per day and intent."""
    return routing.intent_counts(tables.read_table(spark, folder, tables.CHAT_QUESTIONS))


def question_followups(spark: SparkSession, folder: str) -> DataFrame:
    """Which intent follows which in a chat session, and whether it was suggested."""
    return routing.question_followups(tables.read_table(spark, folder, tables.CHAT_QUESTIONS))


# partners
def load_partner_list(spark: SparkSession, folder: str) -> DataFrame:
    """Partner rows that satisfy the list's constraints; violating rows are quarantined."""
    return BatchBuild(spark, folder).partner_list()


def sample_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded sample of TESLA stage rows as a partner VIN list."""
    return overlap.sample_cohort(_p(spark, folder).stage)


def overlap_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct matched partner prefixes with totals and percent."""
    p = _p(spark, folder)
    return overlap.overlap_count(tables.read_table(spark, folder, tables.PARTNER_VINS), p.stage,
                                 p.star)


def overlap_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Match pairs per county and region, small groups dropped."""
    p = _p(spark, folder)
    return overlap.overlap_by_county(tables.read_table(spark, folder, tables.PARTNER_VINS),
                                     p.stage, p.places)


def overlap_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Match pairs per model year and model, small groups dropped."""
    p = _p(spark, folder)
    return overlap.overlap_by_year(tables.read_table(spark, folder, tables.PARTNER_VINS), p.stage)


def overlap_vehicles_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Matched vehicles per county and region, small groups dropped."""
    p = _p(spark, folder)
    return overlap.overlap_vehicles_by_county(tables.read_table(spark, folder, tables.PARTNER_VINS),
                                              p.stage, p.places)


def overlap_by_county_vehicles_k(spark: SparkSession, folder: str, k: int = d.OVERLAP_MIN_GROUP) -> DataFrame:
    """Distinct matched vehicles per county and region, groups under k vehicles withheld."""
    p = _p(spark, folder)
    return overlap.released_vehicles_by_county(tables.read_table(spark, folder, tables.PARTNER_VINS),
                                               p.stage, p.places, k)


def registrations_by_utility(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles in each electric utility's service area."""
    return serving.registrations_by_utility(_p(spark, folder).stage)


def overlap_from_summaries(spark: SparkSession, folder: str, k: int = d.OVERLAP_MIN_GROUP) -> DataFrame:
    """Estimated overlap of each campaign with each county, from stored summaries alone."""
    ws = workspace.new_workspace(spark, "summaries")
    partner = tables.read_table(spark, folder, tables.PARTNER_VINS)
    summaries.summarize(partner, "campaign_id").write.parquet(f"{ws}/partner")
    summaries.summarize(_p(spark, folder).stage, "county").write.parquet(f"{ws}/register")
    counties = summaries.combined(spark.read.parquet(f"{ws}/register"), "county")
    return summaries.estimated_overlap(spark.read.parquet(f"{ws}/partner"), counties, k)


# corrections and notices
def recall_vehicles(spark: SparkSession, folder: str, campaign: str = "RECALL_NOTICE_07") -> DataFrame:
    """Vehicles on a campaign's recall list; prefixes that no vehicle has are stored beside the register."""
    ws = workspace.new_workspace(spark, "recall")
    recalls.store_register(_p(spark, folder).stage, f"{ws}/register")
    listed = recalls.recall_list(tables.read_table(spark, folder, tables.PARTNER_VINS), campaign)
    recalls.prefixes_without_vehicles(spark, f"{ws}/register", listed).write.parquet(f"{ws}/without_vehicles")
    return recalls.recalled_vehicles(spark, f"{ws}/register", listed)


def repair_by_vin(spark: SparkSession, folder: str) -> DataFrame:
    """Corrections by VIN prefix; the corrected stage is stored beside the original."""
    ws = workspace.new_workspace(spark, "repair")
    stage = _p(spark, folder).store(ws, ("stage",)).stage
    vin_repair.usual_values(stage).write.parquet(f"{ws}/usual_values")
    usual = spark.read.parquet(f"{ws}/usual_values")
    vin_repair.repaired_stage(stage, usual).write.parquet(f"{ws}/repaired_stage")
    return vin_repair.vin_corrections(stage, usual)


# planning
def charging_sites(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Places for k charging sites with a short way from the state's registered vehicles."""
    ws = workspace.new_workspace(spark, "charging")
    charging.vehicle_positions(_p(spark, folder).stage).write.parquet(f"{ws}/positions")
    return charging.charging_sites(spark.read.parquet(f"{ws}/positions"), k)


# audit
def run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact once as one run, record its audit row, and replay the record.

    The replay finds the run already audited and writes nothing, so the table holds
    one row for the run.
    """
    ws = workspace.new_workspace(spark, "run-audit")
    log = AuditLog(spark, f"{ws}/audit")
    started = run_time()
    p = _p(spark, folder).store(f"{ws}/_steps")
    ended = run_time()
    for _ in range(2):
        log.record_run(1, p.fact, started, ended)
    return log.rows().select(
        "file_name", "load_start_time", "load_end_time", "records_loaded", "records_failed", "load_status")


# publishing
def gold_set(p: Pipeline, names: list[str]) -> dict[str, DataFrame]:
    """The named tables of a pipeline under the names they are published by."""
    frames = {"fact_registrations": p.fact, "dim_vehicle": p.dim_vehicle,
              "dim_geography": p.dim_geography, "dim_date": p.dim_date}
    return {n: frames[n] if n in frames else p.mart(n) for n in names}


def publish_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Export the seven shared gold tables with a row-count manifest."""
    target = workspace.new_workspace(spark, "published")
    p = _p(spark, folder).store(f"{target}/_steps")
    return publish.publish_tables(gold_set(p, publish.PUBLISHED_TABLES), target)


def fact_partitioned_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The registration fact, stored by model year and read back."""
    ws = workspace.new_workspace(spark, "by-year")
    publish.write_by_year(_p(spark, folder).store(f"{ws}/_steps", ("stage",)).fact, f"{ws}/fact")
    return publish.read_by_year(spark, f"{ws}/fact")


def migrate_tables(spark: SparkSession, folder: str, fmt: str = "orc") -> DataFrame:
    """Copy five gold tables into another format and reconcile them."""
    root = workspace.new_workspace(spark, "migrated")
    p = _p(spark, folder).store(f"{root}/_steps")
    return publish.migrate_tables(gold_set(p, publish.MIGRATED_TABLES), root, fmt)
