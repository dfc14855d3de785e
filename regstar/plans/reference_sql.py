"""Reference SQL for the named jobs, in the DuckDB dialect, over the bronze tables as views.

Each constant computes what the job of the same (lower-case) name returns, written
independently of the Spark code as plain SQL with window functions, so tests can
compare the two. ``BASE`` holds the shared chain of common table expressions;
``reference_sql(name)`` returns one complete statement. Jobs whose output carries
the run's wall-clock time have no statement here.
"""

from __future__ import annotations

from regstar.domain import SUGGESTED_FOLLOWUPS
from regstar.operators.metrics import DIMENSION_NAMES

# Numeric text accepted by the number parsers.
_NUM = r"'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"


def _ratio2(a: str, b: str) -> str:
    """a / b rounded half away from zero to 2 places, exactly (integer inputs)."""
    return (f"(CASE WHEN ({b}) IS NULL OR ({b}) = 0 THEN NULL ELSE "
            f"CAST(sign({a}) * sign({b}) * ((200 * abs({a}) + abs({b})) // (2 * abs({b}))) AS DOUBLE)"
            f" / 100.0 END)")


def _pct(a: str, b: str) -> str:
    """100 * a / b rounded half away from zero to 2 places."""
    return _ratio2(f"(100 * ({a}))", b)


def _title(x: str) -> str:
    """Title case: upper after start, white space or -.,/&(), lower elsewhere."""
    low = f"lower({x})"
    return (f"(CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"range(1, length({x}) + 1), lambda i: CASE WHEN i = 1 OR regexp_full_match("
            f"substr({low}, i - 1, 1), '[\\s\\-.,/&()]') THEN upper(substr({low}, i, 1)) "
            f"ELSE substr({low}, i, 1) END), '') END)")

BASE = r"""
flat AS (
  SELECT r.file_name, d.load_timestamp, r.record_index, r.record
  FROM ev_records r JOIN ev_documents d ON r.file_name = d.file_name
  WHERE d.meta IS NOT NULL
),
fields AS (
  SELECT file_name, load_timestamp, record_index, record,
    record[22] AS dol_vehicle_id,
    upper(trim(record[9])) AS vin_partial,
    coalesce(upper(trim(record[15])), 'UNKNOWN') AS make,
    CASE WHEN upper(trim(record[16])) IS NULL OR upper(trim(record[16])) IN ('', 'NONE')
         THEN 'UNKNOWN' ELSE upper(trim(record[16])) END AS model,
    TRY_CAST(TRY_CAST(record[14] AS DECIMAL(38,0)) AS BIGINT) AS model_year,
    record[17] AS ev_type_full,
    record[18] AS cafv_eligibility,
    TRY_CAST(TRY_CAST(record[19] AS DECIMAL(38,0)) AS BIGINT) AS electric_range_miles,
    CASE WHEN regexp_full_match(record[20], __NUM__) THEN TRY_CAST(record[20] AS DOUBLE) END
      AS base_msrp_usd,
    nullif(__T10__, 'None') AS county,
    __T11__ AS city,
    upper(trim(record[12])) AS state_code,
    trim(record[13]) AS zip_code,
    TRY_CAST(TRY_CAST(record[21] AS DECIMAL(38,0)) AS BIGINT) AS legislative_district,
    CASE WHEN trim(record[24]) IN ('None', '') THEN NULL ELSE trim(record[24]) END
      AS electric_utility,
    CASE WHEN trim(record[25]) = 'None' THEN NULL ELSE trim(record[25]) END AS census_tract_2020,
    CASE WHEN record[23] IS NULL OR record[23] = 'None' THEN NULL
         ELSE regexp_replace(record[23], 'POINT \(|\)', '', 'g') END AS bare_point,
    sha256(concat_ws('|', coalesce(record[22], ''), coalesce(record[9], ''),
      coalesce(record[15], ''), coalesce(record[16], ''), coalesce(record[14], ''),
      coalesce(record[17], ''), coalesce(record[19], ''), coalesce(record[13], '')))
      AS bronze_row_hash,
    (record[22] IS NOT NULL AND record[9] IS NOT NULL AND record[17] IS NOT NULL) AS valid
  FROM flat
),
typed AS (
  SELECT *,
    coalesce(electric_range_miles = 0, true) AS is_range_unknown,
    coalesce(base_msrp_usd = 0, true) AS is_msrp_unknown,
    coalesce(state_code = 'WA', false) AS is_wa_record,
    CASE WHEN regexp_full_match(split_part(bare_point, ' ', 1), __NUM__)
         THEN TRY_CAST(split_part(bare_point, ' ', 1) AS DOUBLE) END AS vehicle_longitude,
    CASE WHEN regexp_full_match(split_part(bare_point, ' ', 2), __NUM__)
         THEN TRY_CAST(split_part(bare_point, ' ', 2) AS DOUBLE) END AS vehicle_latitude
  FROM fields
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dol_vehicle_id
                               ORDER BY record_index, load_timestamp, file_name) AS rn
  FROM typed WHERE dol_vehicle_id IS NOT NULL
),
stage AS (
  SELECT dol_vehicle_id, vin_partial, make, model, model_year, ev_type_full, cafv_eligibility,
    electric_range_miles, is_range_unknown, base_msrp_usd, is_msrp_unknown, county, city,
    state_code, zip_code, is_wa_record, vehicle_latitude, vehicle_longitude,
    legislative_district, electric_utility, census_tract_2020, bronze_row_hash,
    file_name AS source_file
  FROM ranked WHERE rn = 1 AND valid
),
mm_values AS (
  SELECT DISTINCT record[15] AS make, record[16] AS model FROM flat
  WHERE record[15] IS NOT NULL AND record[16] IS NOT NULL
),
geo_values AS (
  SELECT DISTINCT record[12] AS state, record[10] AS county, record[11] AS city,
    record[13] AS zip_code, record[25] AS census_tract_2020
  FROM flat WHERE record[13] IS NOT NULL
),
type_values AS (
  SELECT DISTINCT record[17] AS ev_type, record[18] AS cafv_eligibility FROM flat
  WHERE record[17] IS NOT NULL AND record[18] IS NOT NULL
),
util_values AS (
  SELECT DISTINCT record[24] AS utility_name FROM flat WHERE record[24] IS NOT NULL
),
silver AS (
  SELECT s.* FROM stage s
  LEFT JOIN mm_values m ON upper(m.make) = upper(s.make) AND upper(m.model) = upper(s.model)
  LEFT JOIN geo_values g ON g.state = s.state_code AND g.county = s.county AND g.city = s.city
    AND g.zip_code = s.zip_code
    AND coalesce(g.census_tract_2020, '') = coalesce(s.census_tract_2020, '')
  LEFT JOIN type_values t ON t.ev_type = s.ev_type_full AND t.cafv_eligibility = s.cafv_eligibility
  LEFT JOIN util_values u ON u.utility_name = s.electric_utility
),
dim_vehicle AS (
  SELECT row_number() OVER (ORDER BY make NULLS LAST, model NULLS LAST,
           ev_type_full NULLS LAST, cafv_eligibility NULLS LAST) AS vehicle_key,
    make, model, ev_type_full,
    CASE WHEN starts_with(ev_type_full, 'Battery') THEN 'BEV' ELSE 'PHEV' END AS ev_type_short,
    cafv_eligibility,
    coalesce(make = 'TESLA', false) AS is_tesla,
    coalesce(starts_with(ev_type_full, 'Battery'), false) AS is_bev,
    CASE WHEN make = 'TESLA' THEN 'Tesla'
         WHEN make IN ('RIVIAN', 'LUCID', 'POLESTAR', 'FISKER') THEN 'EV Startup'
         ELSE 'Legacy OEM' END AS make_tier
  FROM (SELECT DISTINCT make, model, ev_type_full, cafv_eligibility FROM stage)
),
dim_geography AS (
  SELECT row_number() OVER (ORDER BY state_code NULLS LAST, county NULLS LAST, city NULLS LAST,
           zip_code NULLS LAST, census_tract_2020 NULLS LAST) AS geo_key,
    state_code, county, city, zip_code, census_tract_2020,
    CASE WHEN state_code IS NOT NULL AND state_code <> 'WA' THEN 'Out-of-State'
         WHEN county IN ('King', 'Pierce', 'Snohomish', 'Kitsap', 'Thurston', 'Clark')
           THEN 'Western WA (Metro)'
         WHEN county IN ('Spokane', 'Yakima', 'Benton', 'Franklin') THEN 'Eastern WA'
         ELSE 'Western WA (Other)' END AS region_group
  FROM (SELECT DISTINCT state_code, county, city, zip_code, census_tract_2020 FROM stage
        WHERE zip_code IS NOT NULL)
),
dim_utility AS (
  SELECT row_number() OVER (ORDER BY utility_name) AS utility_key, utility_name
  FROM (SELECT DISTINCT electric_utility AS utility_name FROM stage
        WHERE electric_utility IS NOT NULL)
),
dim_date AS (
  SELECT y AS date_key, y AS model_year,
    CAST(floor((y - 1) / 10) * 10 AS BIGINT)::VARCHAR || 's' AS decade,
    CASE WHEN y >= 2020 THEN '2020+' WHEN y >= 2015 THEN '2015-2019'
         WHEN y >= 2010 THEN '2010-2014' ELSE 'Pre-2010' END AS era
  FROM range(1999, 2027) t(y)
),
fact AS (
  SELECT s.dol_vehicle_id, s.vin_partial, s.model_year AS date_key, v.vehicle_key, g.geo_key,
    u.utility_key, s.electric_range_miles, s.is_range_unknown, s.base_msrp_usd,
    s.is_msrp_unknown, s.is_wa_record, s.vehicle_latitude, s.vehicle_longitude,
    s.legislative_district, s.bronze_row_hash, s.source_file
  FROM silver s
  LEFT JOIN dim_vehicle v ON v.make = s.make AND v.model = s.model
    AND v.ev_type_full = s.ev_type_full AND v.cafv_eligibility = s.cafv_eligibility
  LEFT JOIN dim_geography g ON g.state_code = s.state_code AND g.county = s.county
    AND g.city = s.city AND g.zip_code = s.zip_code
    AND coalesce(g.census_tract_2020, '') = coalesce(s.census_tract_2020, '')
  LEFT JOIN dim_utility u ON u.utility_name = s.electric_utility
),
star AS (
  SELECT f.*, v.make, v.model, v.ev_type_full, v.ev_type_short, v.cafv_eligibility, v.is_tesla,
    v.is_bev, v.make_tier, g.state_code, g.county, g.region_group
  FROM fact f LEFT JOIN dim_vehicle v ON f.vehicle_key = v.vehicle_key
  LEFT JOIN dim_geography g ON f.geo_key = g.geo_key
),
agg_yoy_growth AS (
  SELECT model_year, ev_type_short, registrations,
    CAST(sum(registrations) OVER (PARTITION BY ev_type_short ORDER BY model_year NULLS LAST
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_registrations,
    prev AS prev_year_registrations,
    CASE WHEN prev > 0 THEN pct(registrations - prev, prev) END AS yoy_growth_pct,
    pct(registrations, sum(registrations) OVER (PARTITION BY model_year)) AS pct_of_year_total
  FROM (SELECT *, lag(registrations) OVER (PARTITION BY ev_type_short
                                           ORDER BY model_year NULLS LAST) AS prev
        FROM (SELECT date_key AS model_year, ev_type_short, count(*) AS registrations
              FROM star GROUP BY ALL))
),
agg_regional_adoption AS (
  SELECT state_code, county, region_group, ev_type_short, registrations, bev_count, phev_count,
    pct(bev_count, registrations) AS bev_pct,
    rank() OVER (PARTITION BY ev_type_short ORDER BY registrations DESC) AS county_rank
  FROM (SELECT state_code, county, region_group, ev_type_short, count(*) AS registrations,
          count(*) FILTER (WHERE is_bev) AS bev_count,
          count(*) FILTER (WHERE NOT is_bev) AS phev_count
        FROM star WHERE is_wa_record GROUP BY ALL)
),
agg_market_share AS (
  SELECT make, make_tier, is_tesla, state_code, region_group, ev_type_short, registrations,
    pct(registrations, sum(registrations) OVER (PARTITION BY state_code, ev_type_short))
      AS market_share_pct,
    rank() OVER (PARTITION BY state_code, ev_type_short ORDER BY registrations DESC) AS make_rank
  FROM (SELECT make, make_tier, is_tesla, state_code, region_group, ev_type_short,
          count(*) AS registrations FROM star GROUP BY ALL)
),
agg_cafv_eligibility AS (
  SELECT ev_type_short, ev_type_full, cafv_eligibility, registrations,
    pct(registrations, sum(registrations) OVER ()) AS pct_of_total,
    pct(registrations, sum(registrations) OVER (PARTITION BY ev_type_short)) AS pct_within_ev_type
  FROM (SELECT ev_type_short, ev_type_full, cafv_eligibility, count(*) AS registrations
        FROM star GROUP BY ALL)
),
agg_model_trends AS (
  SELECT make, model, ev_type_short, make_tier, model_year, registrations,
    prev AS prev_year_registrations,
    CASE WHEN prev > 0 THEN pct(registrations - prev, prev) END AS yoy_momentum_pct,
    rank() OVER (PARTITION BY model_year ORDER BY registrations DESC) AS rank_in_year
  FROM (SELECT *, lag(registrations) OVER (PARTITION BY make, model, ev_type_short
                                           ORDER BY model_year NULLS LAST) AS prev
        FROM (SELECT make, model, ev_type_short, make_tier, date_key AS model_year,
                count(*) AS registrations FROM star GROUP BY ALL))
)
""".replace("__NUM__", _NUM).replace("__T10__", _title("trim(record[10])")) \
    .replace("__T11__", _title("trim(record[11])"))


FLATTEN_RECORDS = "SELECT file_name, load_timestamp, record_index, record FROM flat"

EXTRACT_FIELDS = """SELECT file_name, load_timestamp, record_index, dol_vehicle_id, vin_partial, make,
  model, model_year, ev_type_full, cafv_eligibility, electric_range_miles, is_range_unknown,
  base_msrp_usd, is_msrp_unknown, county, city, state_code, zip_code, is_wa_record,
  legislative_district, electric_utility, census_tract_2020 FROM typed"""

EXTRACT_COORDINATES = """SELECT file_name, load_timestamp, record_index, vehicle_longitude,
  vehicle_latitude FROM typed"""

ROW_FINGERPRINT = "SELECT file_name, load_timestamp, record_index, bronze_row_hash FROM typed"

COLUMN_CATALOG = """SELECT file_name, load_timestamp, CAST(pos - 1 AS BIGINT) AS col_position,
  col.fieldName AS field_name, col.dataTypeName AS data_type_name
  FROM (SELECT file_name, load_timestamp, unnest(meta.view.columns) AS col,
          generate_subscripts(meta.view.columns, 1) AS pos FROM ev_documents)"""

PREVIEW_RECORDS = """SELECT file_name, load_timestamp, record_index, record FROM flat
  WHERE record_index < 3"""

PEEK_FIELDS = """SELECT file_name, load_timestamp, record[9] AS vin_partial, record[15] AS make,
  record[17] AS ev_type, record[19] AS electric_range, record[22] AS dol_vehicle_id
  FROM flat WHERE record_index = 0"""

LOAD_SUMMARY = """SELECT count(*) AS document_count, max(d.meta.view.name) AS dataset_name,
  max(CASE WHEN d.meta IS NOT NULL THEN coalesce(c.n, 0) END) AS max_record_count,
  max(d.load_timestamp) AS latest_load
  FROM ev_documents d LEFT JOIN (SELECT file_name, count(*) AS n FROM ev_records GROUP BY 1) c
  ON d.file_name = c.file_name"""

LIST_LANDED_FILES = """SELECT file_name, size_bytes AS file_size_bytes, last_modified
  FROM landing_files WHERE file_name ILIKE '%ev_population%'"""

DUPLICATE_VEHICLE_REPORT = """SELECT dol_vehicle_id, count(*) AS copies,
  count(DISTINCT file_name) AS files,
  arg_min(file_name, (record_index, load_timestamp, file_name)) AS kept_file,
  min(record_index) AS kept_index,
  arg_min(valid, (record_index, load_timestamp, file_name)) AS winner_valid,
  count(*) FILTER (WHERE valid) - CASE WHEN arg_min(valid, (record_index, load_timestamp, file_name))
    THEN 1 ELSE 0 END AS lost_valid
  FROM typed WHERE dol_vehicle_id IS NOT NULL GROUP BY dol_vehicle_id HAVING count(*) >= 2"""

STAGE_ROW_ACCOUNTING = """SELECT input_records, stage_rows, rejected_rows, valid_losers,
  lost_to_invalid_winner,
  input_records = stage_rows + rejected_rows + valid_losers AS balanced
  FROM (SELECT
    (SELECT count(*) FROM flat) AS input_records,
    (SELECT count(*) FROM stage) AS stage_rows,
    (SELECT count(*) FROM typed WHERE NOT valid) AS rejected_rows,
    (SELECT count(*) FROM ranked WHERE valid AND rn > 1) AS valid_losers,
    (SELECT count(*) FROM ranked r WHERE valid AND rn > 1 AND EXISTS (
       SELECT 1 FROM ranked w WHERE w.dol_vehicle_id = r.dol_vehicle_id AND w.rn = 1
       AND NOT w.valid)) AS lost_to_invalid_winner)"""

DIM_VEHICLE = "SELECT * FROM dim_vehicle"
DIM_GEOGRAPHY = "SELECT * FROM dim_geography"
DIM_UTILITY = "SELECT * FROM dim_utility"

MASTER_TABLE_COUNTS = """SELECT 'master_make_model' AS table_name, count(*) AS row_count FROM mm_values
  UNION ALL SELECT 'master_geography', count(*) FROM geo_values
  UNION ALL SELECT 'master_ev_type', count(*) FROM type_values
  UNION ALL SELECT 'master_utility', count(*) FROM util_values"""

AGG_YOY_GROWTH = "SELECT * FROM agg_yoy_growth"
AGG_REGIONAL_ADOPTION = "SELECT * FROM agg_regional_adoption"
AGG_MARKET_SHARE = "SELECT * FROM agg_market_share"
AGG_CAFV_ELIGIBILITY = "SELECT * FROM agg_cafv_eligibility"
AGG_MODEL_TRENDS = "SELECT * FROM agg_model_trends"

RANGE_POSITIVE_VIOLATIONS = """SELECT dol_vehicle_id, electric_range_miles FROM fact
  WHERE NOT is_range_unknown AND (electric_range_miles IS NULL OR electric_range_miles <= 0)"""

YOY_GROWTH_TREND = """SELECT model_year, ev_type_short, registrations AS registration_count,
  yoy_growth_pct, cumulative_registrations, pct_of_year_total FROM agg_yoy_growth
  ORDER BY model_year NULLS LAST, ev_type_short NULLS LAST"""

REGIONAL_ADOPTION = """SELECT county, region_group, total_evs,
  pct(total_evs, sum(total_evs) OVER ()) AS wa_share_pct
  FROM (SELECT county, region_group, sum(registrations) AS total_evs FROM agg_regional_adoption
        GROUP BY ALL)
  ORDER BY total_evs DESC, county NULLS LAST, region_group NULLS LAST LIMIT 10"""

BEV_VS_PHEV_PENETRATION = """SELECT ev_type_short, total,
  pct(total, sum(total) OVER ()) AS market_share_pct
  FROM (SELECT ev_type_short, sum(registrations) AS total FROM agg_market_share GROUP BY ALL)
  ORDER BY total DESC, ev_type_short NULLS LAST"""

TESLA_VS_OTHERS = """SELECT manufacturer_group, state_code, total,
  pct(total, sum(total) OVER ()) AS share_pct
  FROM (SELECT CASE WHEN is_tesla THEN 'Tesla' ELSE 'Other' END AS manufacturer_group,
          state_code, sum(registrations) AS total
        FROM agg_market_share WHERE state_code = 'WA' GROUP BY ALL)
  ORDER BY total DESC, manufacturer_group"""

CAFV_ELIGIBILITY_BREAKDOWN = """SELECT ev_type_short, cafv_eligibility,
  registrations AS vehicle_count, pct_of_total AS eligibility_pct,
  pct_within_ev_type AS type_eligibility_pct FROM agg_cafv_eligibility
  ORDER BY vehicle_count DESC, ev_type_short NULLS LAST, cafv_eligibility NULLS LAST,
    type_eligibility_pct NULLS LAST"""

TRENDING_MODELS = """SELECT make, model, model_year, registrations AS registration_count,
  rank_in_year, yoy_momentum_pct FROM agg_model_trends
  WHERE model_year = 2022 AND rank_in_year <= 10
  ORDER BY rank_in_year, make NULLS LAST, model NULLS LAST, registration_count DESC"""

TOTAL_OVERVIEW = """SELECT count(*) AS total_vehicles, count(DISTINCT v.make) AS unique_makes,
  count(DISTINCT v.model) AS unique_models, min(f.date_key) AS earliest_year,
  max(f.date_key) AS latest_year,
  count(*) FILTER (WHERE v.ev_type_short = 'BEV') AS bev_count,
  count(*) FILTER (WHERE v.ev_type_short = 'PHEV') AS phev_count,
  count(*) FILTER (WHERE f.is_wa_record) AS wa_vehicles
  FROM fact f LEFT JOIN dim_vehicle v ON f.vehicle_key = v.vehicle_key"""

TOTAL_VEHICLES = "SELECT count(*) AS total_vehicles FROM fact"

RECENT_GROWTH = """SELECT model_year, ev_type_short, registrations, yoy_growth_pct
  FROM agg_yoy_growth WHERE model_year >= 2020 ORDER BY model_year, ev_type_short NULLS LAST"""

TOP_MAKES = """SELECT make, sum(registrations) AS total,
  ratio2(sum(CAST(round(market_share_pct * 100) AS BIGINT)), 100 * count(market_share_pct))
    AS share_pct
  FROM agg_market_share WHERE state_code = 'WA' GROUP BY make
  ORDER BY total DESC, make NULLS LAST LIMIT 5"""

TOP_COUNTIES = """SELECT county, region_group, sum(registrations) AS evs FROM agg_regional_adoption
  GROUP BY ALL ORDER BY evs DESC, county NULLS LAST, region_group NULLS LAST LIMIT 10"""

STAR_METRICS = """SELECT g.region_group, d.era, v.ev_type_short,
  count(f.dol_vehicle_id) AS total_registrations,
  avg(f.electric_range_miles) AS avg_electric_range, avg(f.base_msrp_usd) AS avg_msrp
  FROM fact f LEFT JOIN dim_vehicle v ON f.vehicle_key = v.vehicle_key
  LEFT JOIN dim_geography g ON f.geo_key = g.geo_key
  LEFT JOIN dim_date d ON f.date_key = d.date_key GROUP BY ALL"""

MART_METRICS = """SELECT region_group, sum(registrations) AS ev_count, sum(bev_count) AS bev_count,
  sum(phev_count) AS phev_count, avg(bev_pct) AS bev_pct, min(county_rank) AS county_rank
  FROM agg_regional_adoption GROUP BY region_group"""

RANGE_PRICE_BY_MAKE = """SELECT v.make, count(*) AS vehicles,
  count(*) FILTER (WHERE NOT f.is_range_unknown) AS known_range_vehicles,
  avg(f.electric_range_miles) FILTER (WHERE NOT f.is_range_unknown) AS avg_known_range,
  count(*) FILTER (WHERE NOT f.is_msrp_unknown) AS known_msrp_vehicles,
  avg(f.base_msrp_usd) FILTER (WHERE NOT f.is_msrp_unknown) AS avg_known_msrp
  FROM fact f LEFT JOIN dim_vehicle v ON f.vehicle_key = v.vehicle_key GROUP BY v.make"""

METRICS_BY_DIMENSION = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS dimension, CAST({name.replace("date.", "d.").replace("fact.", "f.")} AS VARCHAR) AS value,
  count(f.dol_vehicle_id) AS total_registrations, avg(f.electric_range_miles) AS avg_electric_range,
  avg(f.base_msrp_usd) AS avg_msrp
  FROM fact f LEFT JOIN dim_vehicle vehicle ON f.vehicle_key = vehicle.vehicle_key
  LEFT JOIN dim_geography geography ON f.geo_key = geography.geo_key
  LEFT JOIN (SELECT *, model_year = year(current_date) AS is_current_year FROM dim_date) d
    ON f.date_key = d.date_key GROUP BY ALL"""
    for name in DIMENSION_NAMES)

VEHICLE_HISTORY = """SELECT dol_vehicle_id,
  row_number() OVER w AS version, load_timestamp AS valid_from, lead(load_timestamp) OVER w AS valid_to,
  lead(load_timestamp) OVER w IS NULL AS is_current, state.*
  FROM (SELECT *, lag(state) OVER (PARTITION BY dol_vehicle_id ORDER BY load_timestamp) AS before
        FROM (SELECT dol_vehicle_id, load_timestamp, row_number() OVER (PARTITION BY dol_vehicle_id,
                load_timestamp ORDER BY record_index, file_name) AS copy,
                {'vin_partial': vin_partial, 'make': make, 'model': model, 'model_year': model_year,
                 'ev_type_full': ev_type_full, 'cafv_eligibility': cafv_eligibility,
                 'electric_range_miles': electric_range_miles, 'base_msrp_usd': base_msrp_usd,
                 'county': county, 'city': city, 'state_code': state_code, 'zip_code': zip_code,
                 'legislative_district': legislative_district, 'electric_utility': electric_utility,
                 'census_tract_2020': census_tract_2020} AS state
              FROM typed WHERE valid) WHERE copy = 1)
  WHERE before IS DISTINCT FROM state WINDOW w AS (PARTITION BY dol_vehicle_id ORDER BY load_timestamp)"""

LANDING_RECONCILIATION = """SELECT coalesce(l.file_name, b.file_name) AS file_name,
  CASE WHEN l.file_name IS NULL THEN 'NOT LISTED' WHEN b.loads IS NULL THEN 'NOT LOADED'
       WHEN b.unreadable = b.loads THEN 'UNREADABLE' WHEN b.loads > 1 THEN 'LOADED AGAIN'
       ELSE 'LOADED' END AS status,
  l.size_bytes, l.last_modified, coalesce(b.loads, 0) AS loads, coalesce(b.unreadable, 0) AS unreadable_loads,
  b.first_load, date_diff('microsecond', l.last_modified, b.first_load) / 1e6 AS delay_seconds
  FROM landing_files l FULL JOIN (
    SELECT file_name, count(*) AS loads, count(*) FILTER (WHERE meta IS NULL) AS unreadable,
      min(load_timestamp) AS first_load FROM ev_documents GROUP BY file_name) b ON l.file_name = b.file_name
  WHERE b.loads IS NOT NULL OR (l.file_name ILIKE '%ev!_population%' ESCAPE '!' AND l.file_name ILIKE '%.json')"""

REGISTRATIONS_BY_UTILITY = """SELECT utility_name, count(*) AS vehicles,
  count(*) FILTER (WHERE bev) AS bev_count, count(*) FILTER (WHERE NOT bev) AS phev_count,
  count(*) FILTER (WHERE named > 1) AS shared_vehicles,
  pct(count(*), (SELECT count(*) FROM stage)) AS pct_of_vehicles
  FROM (SELECT bev, len(names) AS named,
          unnest(CASE WHEN len(names) = 0 THEN [NULL] ELSE names END) AS utility_name
        FROM (SELECT coalesce(starts_with(ev_type_full, 'Battery'), false) AS bev,
                list_distinct(list_filter(list_transform(string_split(coalesce(electric_utility, ''), '||'),
                  lambda x: trim(x)), lambda x: x <> '')) AS names FROM stage))
  GROUP BY utility_name"""

LOAD_PARTNER_LIST = """SELECT vin_partial, campaign_id, partner_make FROM partner_vins
  WHERE vin_partial IS NOT NULL AND length(vin_partial) <= 10
  AND (campaign_id IS NULL OR length(campaign_id) <= 50)
  AND (partner_make IS NULL OR length(partner_make) <= 50)"""

SAMPLE_COHORT = """SELECT vin_partial, 'CAMPAIGN_2024_Q1' AS campaign_id, 'TESLA' AS partner_make
  FROM stage WHERE make = 'TESLA' ORDER BY md5('42' || dol_vehicle_id), dol_vehicle_id LIMIT 5000"""

OVERLAP_COUNT = """SELECT overlap_vehicles, partner_total, provider_total,
  pct(overlap_vehicles, partner_total) AS overlap_pct FROM (SELECT
  (SELECT count(DISTINCT p.vin_partial) FROM partner_vins p
     WHERE p.vin_partial IN (SELECT vin_partial FROM stage)) AS overlap_vehicles,
  (SELECT count(*) FROM partner_vins) AS partner_total,
  (SELECT count(*) FROM fact) AS provider_total)"""

OVERLAP_BY_COUNTY = """SELECT county, region_group, overlap_count,
  pct(overlap_count, sum(overlap_count) OVER ()) AS pct_of_overlap
  FROM (SELECT s.county, g.region_group, count(*) AS overlap_count
        FROM partner_vins p JOIN stage s ON p.vin_partial = s.vin_partial
        LEFT JOIN dim_geography g ON g.state_code = s.state_code AND g.county = s.county
        GROUP BY ALL HAVING count(*) >= 5)"""

OVERLAP_BY_YEAR = """SELECT model_year, model, overlap_count,
  pct(overlap_count, sum(overlap_count) OVER ()) AS pct_of_overlap
  FROM (SELECT s.model_year, s.model, count(*) AS overlap_count
        FROM partner_vins p JOIN stage s ON p.vin_partial = s.vin_partial
        GROUP BY ALL HAVING count(*) >= 5)
  ORDER BY model_year DESC NULLS LAST, overlap_count DESC, model NULLS LAST"""

OVERLAP_VEHICLES_BY_COUNTY = """SELECT county, region_group, overlap_count,
  pct(overlap_count, sum(overlap_count) OVER ()) AS pct_of_overlap
  FROM (SELECT s.county, r.region_group, count(*) AS overlap_count
        FROM stage s LEFT JOIN (SELECT DISTINCT state_code, county, region_group FROM dim_geography) r
          ON r.state_code = s.state_code AND r.county = s.county
        WHERE s.vin_partial IN (SELECT vin_partial FROM partner_vins)
        GROUP BY ALL HAVING count(*) >= 5)"""

RECALL_VEHICLES = """SELECT dol_vehicle_id, vin_partial, make, model, model_year, county, city, state_code, zip_code
  FROM stage WHERE trim(vin_partial) <> '' AND upper(trim(vin_partial)) IN (
    SELECT upper(trim(vin_partial)) FROM partner_vins WHERE campaign_id = 'RECALL_NOTICE_07')"""

REPAIR_BY_VIN = """SELECT dol_vehicle_id, field, old_value, new_value, agreeing_vehicles
  FROM (SELECT s.vin_partial, s.dol_vehicle_id, unnest([
          {'field': 'make', 'old_value': s.make}, {'field': 'model', 'old_value': s.model},
          {'field': 'model_year', 'old_value': CAST(s.model_year AS VARCHAR)},
          {'field': 'ev_type_full', 'old_value': s.ev_type_full}], recursive := true) FROM stage s)
  JOIN (SELECT vin_partial, field, value AS new_value, vehicles AS agreeing_vehicles
        FROM (SELECT *, sum(vehicles) OVER (PARTITION BY vin_partial, field) AS every
              FROM (SELECT vin_partial, field, value, count(*) AS vehicles
                    FROM (SELECT vin_partial, unnest([
                            {'field': 'make', 'value': make}, {'field': 'model', 'value': model},
                            {'field': 'model_year', 'value': CAST(model_year AS VARCHAR)},
                            {'field': 'ev_type_full', 'value': ev_type_full}], recursive := true) FROM stage)
                    WHERE value NOT IN ('', 'UNKNOWN') AND vin_partial <> '' GROUP BY ALL))
        WHERE 2 * vehicles > every) USING (vin_partial, field)
  WHERE old_value IS DISTINCT FROM new_value"""

ROUTE_QUESTIONS = None  # built below from the keyword lists

INTENT_COUNTS = None


def _route_select() -> str:
    from regstar.domain import INTENT_KEYWORDS
    scores = []
    for name, kws in INTENT_KEYWORDS:
        terms = " + ".join(
            f"CASE WHEN contains(lower(question), '{kw}') THEN 1 ELSE 0 END" for kw in kws)
        scores.append(f"({terms}) AS s_{name}")
    names = [n for n, _ in INTENT_KEYWORDS]
    best = "greatest(" + ", ".join(f"s_{n}" for n in names) + ")"
    pick = "CASE " + " ".join(f"WHEN s_{n} = {best} THEN '{n}'" for n in names) + " END"
    return (f"SELECT question_id, asked_at, session_id, "
            f"CASE WHEN {best} > 0 THEN {pick} ELSE 'total_overview' END AS intent, "
            f"CAST({best} AS BIGINT) AS score "
            f"FROM (SELECT *, {', '.join(scores)} FROM chat_questions)")


ROUTE_QUESTIONS = f"SELECT question_id, intent, score FROM ({_route_select()})"
INTENT_COUNTS = f"""SELECT CAST(asked_at AS DATE) AS day, intent, count(*) AS questions,
  count(DISTINCT session_id) AS sessions FROM ({_route_select()}) GROUP BY ALL"""


QUESTION_FOLLOWUPS = f"""SELECT intent, next_intent, followups, sessions,
  pct(followups, sum(followups) OVER (PARTITION BY intent)) AS pct_of_intent,
  (intent, next_intent) IN ({", ".join(f"('{a}', '{b}')" for a, bs in SUGGESTED_FOLLOWUPS.items() for b in bs)})
    AS suggested
  FROM (SELECT intent, next_intent, count(*) AS followups, count(DISTINCT session_id) AS sessions
        FROM (SELECT session_id, intent, lead(intent) OVER (PARTITION BY session_id
                ORDER BY asked_at, question_id) AS next_intent
              FROM ({_route_select()}) WHERE session_id IS NOT NULL)
        WHERE next_intent IS NOT NULL GROUP BY ALL)"""


def _split_args(text: str) -> list[str]:
    depth, start, out = 0, 0, []
    for i, ch in enumerate(text):
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == "," and depth == 0:
            out.append(text[start:i].strip())
            start = i + 1
    out.append(text[start:].strip())
    return out


def _expand(sql: str) -> str:
    """Replace pct(a, b) and ratio2(a, b) calls by their exact integer expressions."""
    for fn, build in (("pct(", _pct), ("ratio2(", _ratio2)):
        while True:
            at = sql.find(fn)
            while at > 0 and (sql[at - 1].isalnum() or sql[at - 1] == "_"):
                at = sql.find(fn, at + 1)
            if at < 0:
                break
            depth, j = 0, at + len(fn) - 1
            for j in range(at + len(fn) - 1, len(sql)):
                if sql[j] == "(":
                    depth += 1
                elif sql[j] == ")":
                    depth -= 1
                    if depth == 0:
                        break
            a, b = _split_args(sql[at + len(fn):j])
            sql = sql[:at] + build(_expand(a), _expand(b)) + sql[j + 1:]
    return sql


def reference_sql(name: str) -> str | None:
    """A complete DuckDB statement for job ``name``, or None when it has none."""
    body = globals().get(name.upper())
    if not isinstance(body, str) or name.upper() in {"BASE"}:
        return None
    return _expand("WITH " + BASE + "\n" + body)


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(k.lower() for k, v in globals().items()
                  if k.isupper() and isinstance(v, str) and k not in {"BASE"} and not k.startswith("_"))
