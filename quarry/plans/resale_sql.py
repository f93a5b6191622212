"""Reference SQL (DuckDB dialect) stating what the resale jobs return.

The tables are expected as views named after the landed tables
(``resale_v2``, ``resale_v3``, ``resale_v4``, ``domain_values``,
``extract_catalog``).  Each constant is a complete query; the tests compare
the Spark jobs with them at small scale.  The lease text is computed for the
pinned date 2026-07-17 used by the named jobs.
"""

from __future__ import annotations

_SALE = (
    "month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model, "
    "lease_commence_date, resale_price"
)
_CLEAN = (
    "record_id, month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model, "
    "lease_commence_year, resale_price, tabling_version, remaining_lease"
)
_PRICE_RANK = (
    "CASE WHEN resale_price IS NULL OR isnan(resale_price) THEN 1 ELSE 0 END, "
    "CASE WHEN NOT isnan(resale_price) THEN resale_price END DESC NULLS LAST, record_id"
)
_COMPOSITE = (
    "month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model, "
    "lease_commence_year, remaining_lease"
)

# The whole curation as a chain of common table expressions.
RESALE_CTES = f"""
WITH u AS (
    SELECT {_SALE}, 2::INTEGER AS tabling_version, NULL::BIGINT AS remaining_lease, line_no FROM resale_v2
    UNION ALL
    SELECT {_SALE}, 3::INTEGER AS tabling_version, NULL::BIGINT AS remaining_lease, line_no FROM resale_v3
    UNION ALL
    SELECT {_SALE}, 4::INTEGER AS tabling_version, remaining_lease, line_no FROM resale_v4
),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY tabling_version, line_no) - 1 AS idx, count(*) OVER () AS total FROM u
),
raw AS (
    SELECT {_SALE}, tabling_version, remaining_lease,
           lpad(tabling_version::VARCHAR, 3, '0') || '-' ||
           lpad(idx::VARCHAR, greatest(length((total - 1)::VARCHAR), length(idx::VARCHAR))::INTEGER, '0')
               AS record_id
    FROM numbered
),
flags AS (
    SELECT *,
           coalesce(regexp_full_match(month, '[0-9]{{4}}-(0[1-9]|1[0-2])'), false)
           AND coalesce(regexp_full_match(storey_range, '[0-9]{{2}} TO [0-9]{{2}}'), false)
           AND town IS NOT NULL AND flat_type IS NOT NULL AND flat_model IS NOT NULL AS ok
    FROM raw
),
validated AS (SELECT * EXCLUDE (ok) FROM flags WHERE ok),
rejected AS (SELECT * EXCLUDE (ok) FROM flags WHERE NOT ok),
prepared AS (
    SELECT record_id, month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
           lease_commence_date AS lease_commence_year, resale_price, tabling_version,
           (lease_commence_date + 99 - 2027)::VARCHAR || ' years, 4 months' AS remaining_lease
    FROM validated WHERE month BETWEEN '2012-01' AND '2016-12'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY {_COMPOSITE} ORDER BY {_PRICE_RANK}) AS rn FROM prepared
),
cleaned AS (SELECT {_CLEAN} FROM ranked WHERE rn = 1),
crejects AS (SELECT {_CLEAN} FROM ranked WHERE rn > 1),
means AS (
    SELECT month, town, flat_type, count(*) AS n,
           round_even(avg(CASE WHEN NOT isnan(resale_price) THEN resale_price END), 0)::BIGINT AS avg_price_group
    FROM cleaned GROUP BY month, town, flat_type
),
parts AS (
    SELECT c.*, m.avg_price_group,
           substr(lpad(regexp_replace(c.block, '[^0-9]', '', 'g'),
                       greatest(length(regexp_replace(c.block, '[^0-9]', '', 'g')), 3)::INTEGER, '0'), 1, 3)
               AS block_digits,
           substr(m.avg_price_group::VARCHAR, 1, 2) AS avg_price_digits,
           substr(c.month, 6, 2) AS month_digits,
           substr(c.town, 1, 1) AS town_initial
    FROM cleaned c LEFT JOIN means m
      ON c.month IS NOT DISTINCT FROM m.month AND c.town IS NOT DISTINCT FROM m.town
     AND c.flat_type IS NOT DISTINCT FROM m.flat_type
),
identified AS (
    SELECT *, 'S' || block_digits || avg_price_digits || month_digits || town_initial AS resale_identifier,
           'S-' || block_digits || '-' || avg_price_digits || '-' || month_digits || '-' || town_initial
               AS resale_identifier_validate
    FROM parts
),
iranked AS (
    SELECT *, row_number() OVER (PARTITION BY resale_identifier ORDER BY {_PRICE_RANK}) AS rn FROM identified
),
transformed AS (SELECT {_CLEAN}, resale_identifier FROM iranked WHERE rn = 1),
irejects AS (SELECT {_CLEAN} FROM iranked WHERE rn > 1),
hashed AS (SELECT {_CLEAN}, sha256(resale_identifier) AS resale_identifier FROM transformed),
outlier_stats AS (
    SELECT substr(month, 1, 4) AS year, flat_type, count(*) AS n,
           quantile_cont(CASE WHEN NOT isnan(resale_price) THEN resale_price END, 0.25) AS q1,
           quantile_cont(CASE WHEN NOT isnan(resale_price) THEN resale_price END, 0.5) AS median,
           quantile_cont(CASE WHEN NOT isnan(resale_price) THEN resale_price END, 0.75) AS q3
    FROM raw GROUP BY ALL
),
fenced AS (
    SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM outlier_stats
),
flagged AS (
    SELECT r.record_id, r.month, r.flat_type, r.resale_price, substr(r.month, 1, 4) AS year,
           f.n AS group_samplesize, f.q1, f.median AS group_median, f.q3, f.iqr, f.lower_fence, f.upper_fence,
           coalesce(NOT isnan(r.resale_price)
                    AND (r.resale_price < f.lower_fence OR r.resale_price > f.upper_fence), false) AS is_outlier
    FROM raw r JOIN fenced f
      ON substr(r.month, 1, 4) IS NOT DISTINCT FROM f.year AND r.flat_type IS NOT DISTINCT FROM f.flat_type
),
good_months AS (
    SELECT * FROM raw WHERE coalesce(regexp_full_match(month, '[0-9]{{4}}-(0[1-9]|1[0-2])'), false)
)
"""

UNIFY_EXTRACTS_SQL = RESALE_CTES + "SELECT * FROM raw"
VALIDATE_QUARANTINE_SQL = RESALE_CTES + "SELECT * FROM validated"
VALIDATION_REJECTS_SQL = RESALE_CTES + "SELECT * FROM rejected"
CLEAN_STAGE_SQL = RESALE_CTES + "SELECT * FROM cleaned"
COMPOSITE_REJECTS_SQL = RESALE_CTES + "SELECT * FROM crejects"
TRANSFORM_STAGE_SQL = RESALE_CTES + "SELECT * FROM transformed"
IDENTIFIER_REJECTS_SQL = RESALE_CTES + "SELECT * FROM irejects"
HASH_STAGE_SQL = RESALE_CTES + "SELECT * FROM hashed"

ROWS_PER_VERSION_SQL = RESALE_CTES + "SELECT tabling_version, count(*) AS n FROM raw GROUP BY 1"
SALES_PER_MONTH_SQL = RESALE_CTES + "SELECT month, count(*) AS number_of_sales FROM raw GROUP BY 1"
FLAT_MODEL_FREQUENCY_SQL = RESALE_CTES + """
SELECT flat_model, count(*) AS count, count(*) / (SELECT count(*) FROM raw) AS pcnt FROM raw GROUP BY 1"""
FLAT_MODEL_LONG_TAIL_SQL = RESALE_CTES + """
SELECT flat_model, count(*) AS count, count(*) < 100 AS is_rare FROM raw WHERE flat_model IS NOT NULL GROUP BY 1"""
COMPLETE_ROWS_SQL = RESALE_CTES + """
SELECT * FROM raw WHERE month IS NOT NULL AND town IS NOT NULL AND flat_type IS NOT NULL AND block IS NOT NULL
  AND street_name IS NOT NULL AND storey_range IS NOT NULL AND floor_area_sqm IS NOT NULL
  AND flat_model IS NOT NULL AND lease_commence_date IS NOT NULL AND resale_price IS NOT NULL
  AND tabling_version IS NOT NULL AND record_id IS NOT NULL"""
MONTH_SPAN_PER_VERSION_SQL = RESALE_CTES + """
SELECT tabling_version,
       min(CASE WHEN coalesce(regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])'), false) THEN month END) AS first_month,
       max(CASE WHEN coalesce(regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])'), false) THEN month END) AS last_month,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])'), false))
           AS n_malformed
FROM raw GROUP BY 1"""
LATEST_MONTHS_SALES_SQL = RESALE_CTES + """
SELECT tabling_version, month, number_of_sales FROM (
    SELECT tabling_version, month, count(*) AS number_of_sales,
           row_number() OVER (PARTITION BY tabling_version ORDER BY month DESC) AS rn
    FROM good_months GROUP BY 1, 2
) WHERE rn <= 12"""
MONTHLY_COUNT_STATS_SQL = RESALE_CTES + """
, x AS (SELECT count(*) AS x FROM good_months GROUP BY month),
  o AS (SELECT x, row_number() OVER (ORDER BY x) AS k, count(*) OVER () AS n FROM x)
SELECT count(*) AS n_months, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       min(CASE WHEN k >= ceil(0.25 * n) THEN x END) AS q25,
       min(CASE WHEN k >= ceil(0.5 * n) THEN x END) AS median,
       min(CASE WHEN k >= ceil(0.75 * n) THEN x END) AS q75,
       max(x) AS max
FROM o"""
MONTH_GAPS_SQL = RESALE_CTES + """
, present AS (SELECT DISTINCT month FROM good_months),
  cal AS (
    SELECT strftime(d, '%Y-%m') AS month FROM (
        SELECT unnest(generate_series(strptime(min(month) || '-01', '%Y-%m-%d'),
                                      strptime(max(month) || '-01', '%Y-%m-%d'), INTERVAL 1 MONTH)) AS d
        FROM present)
  )
SELECT c.month, CASE WHEN p.month IS NOT NULL THEN 1 END AS in_data FROM cal c LEFT JOIN present p USING (month)"""
YEAR_COVERAGE_SQL = MONTH_GAPS_SQL.replace(
    "SELECT c.month, CASE WHEN p.month IS NOT NULL THEN 1 END AS in_data FROM cal c LEFT JOIN present p USING (month)",
    """, gaps AS (SELECT c.month, CASE WHEN p.month IS NOT NULL THEN 1 END AS in_data
             FROM cal c LEFT JOIN present p USING (month))
SELECT substr(month, 1, 4)::INTEGER AS year, count(*) AS n_months, count(in_data) AS n_present FROM gaps GROUP BY 1""",
)
IQR_OUTLIERS_SQL = RESALE_CTES + "SELECT * FROM flagged"
COHORT_FENCES_SQL = RESALE_CTES + """
SELECT f.year, f.flat_type, f.n, f.q1, f.median, f.q3, f.iqr, f.lower_fence, f.upper_fence,
       (SELECT count(*) FROM flagged g WHERE g.is_outlier AND g.year IS NOT DISTINCT FROM f.year
          AND g.flat_type IS NOT DISTINCT FROM f.flat_type) AS n_outlier
FROM fenced f"""
OUTLIER_RATE_BY_YEAR_SQL = RESALE_CTES + """
SELECT year, count(*) AS n, count(*) FILTER (WHERE is_outlier) AS n_outlier,
       count(*) FILTER (WHERE is_outlier) / count(*) AS pcnt_outlier FROM flagged GROUP BY 1"""
OUTLIER_RATE_OVERALL_SQL = RESALE_CTES + """
SELECT count(*) AS n, count(*) FILTER (WHERE is_outlier) AS n_outlier,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE is_outlier) / count(*) END AS pcnt_outlier FROM flagged"""
GROUP_MEAN_PRICE_SQL = RESALE_CTES + "SELECT * FROM means"
REMAINING_LEASE_TEXT_SQL = RESALE_CTES + """
SELECT record_id, lease_commence_date AS lease_commence_year,
       (lease_commence_date + 99 - 2027)::VARCHAR || ' years, 4 months' AS lease_reference,
       CASE WHEN lease_commence_date IS NOT NULL THEN
           (greatest((lease_commence_date + 99 - 2026) * 12 - 7, 0) // 12)::VARCHAR || ' years, ' ||
           (greatest((lease_commence_date + 99 - 2026) * 12 - 7, 0) % 12)::VARCHAR || ' months'
       END AS lease_calendar
FROM raw"""
REMAINING_LEASE_FREQUENCY_SQL = RESALE_CTES + """
SELECT remaining_lease, count(*) AS count, count(*) / (SELECT count(*) FROM cleaned) AS pcnt FROM cleaned GROUP BY 1"""
RESALE_IDENTIFIER_DERIVE_SQL = RESALE_CTES + """
SELECT record_id, avg_price_group, block_digits, avg_price_digits, month_digits, town_initial,
       resale_identifier, resale_identifier_validate FROM identified"""
HASH_LOOKUP_SQL = RESALE_CTES + """
SELECT DISTINCT resale_identifier, sha256(resale_identifier) AS hash FROM transformed
WHERE resale_identifier IS NOT NULL"""
IDENTIFIER_MULTIPLICITY_SQL = RESALE_CTES + """
, k AS (SELECT resale_identifier, count(*) AS nb_rows FROM identified GROUP BY 1)
SELECT nb_rows, count(*) AS count, count(*) / (SELECT count(*) FROM k) AS pcnt FROM k GROUP BY 1"""
COMPOSITE_KEY_MULTIPLICITY_SQL = RESALE_CTES + f"""
, k AS (SELECT count(*) AS nb_rows FROM prepared GROUP BY {_COMPOSITE})
SELECT nb_rows, count(*) AS count, count(*) / (SELECT count(*) FROM k) AS pcnt FROM k GROUP BY 1"""
DUPLICATE_COMPOSITE_ROWS_SQL = RESALE_CTES + f"""
SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY {_COMPOSITE}) AS nb_rows FROM prepared) WHERE nb_rows > 1"""
CROSS_VERSION_DUPLICATES_SQL = RESALE_CTES + f"""
SELECT {_COMPOSITE}, count(*) AS n_rows, list_sort(list(DISTINCT tabling_version)) AS versions
FROM prepared GROUP BY ALL HAVING count(DISTINCT tabling_version) >= 2"""
COMPOSITE_MAX_TIES_SQL = RESALE_CTES + f"""
, m AS (SELECT *, max(resale_price) OVER (PARTITION BY {_COMPOSITE}) AS mx FROM prepared),
  at_max AS (SELECT * EXCLUDE (mx) FROM m WHERE resale_price = mx)
SELECT *, count(*) OVER (PARTITION BY {_COMPOSITE}) AS n_at_max FROM at_max"""
IDENTIFIER_COLLISIONS_SQL = RESALE_CTES + """
SELECT resale_identifier, count(*) AS n_rows, count(DISTINCT substr(month, 1, 4)) AS n_years,
       count(DISTINCT flat_type) AS n_flat_types, count(DISTINCT block) AS n_blocks, count(DISTINCT town) AS n_towns
FROM identified WHERE resale_identifier IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""
MEDIAN_PRICE_BY_MONTH_TYPE_SQL = RESALE_CTES + """
SELECT month, flat_type, count(*) AS n,
       count(CASE WHEN NOT isnan(resale_price) THEN resale_price END) AS n_priced,
       quantile_cont(CASE WHEN NOT isnan(resale_price) THEN resale_price END, 0.5) AS median_price,
       avg(CASE WHEN NOT isnan(resale_price) THEN resale_price END) AS mean_price
FROM hashed GROUP BY 1, 2"""
SAMPLE_ROWS_SQL = RESALE_CTES + "SELECT * FROM raw ORDER BY md5('1:' || record_id), record_id LIMIT 1000"
STRATIFIED_SAMPLE_SQL = RESALE_CTES + """
, pool AS (
    SELECT * FROM validated WHERE month BETWEEN '2012-01' AND '2016-12'
      AND town IS NOT NULL AND flat_type IS NOT NULL AND block IS NOT NULL AND street_name IS NOT NULL
      AND storey_range IS NOT NULL AND floor_area_sqm IS NOT NULL AND flat_model IS NOT NULL
      AND lease_commence_date IS NOT NULL AND resale_price IS NOT NULL
),
  r AS (SELECT *, row_number() OVER (PARTITION BY tabling_version ORDER BY md5('4:' || record_id), record_id) AS rn
        FROM pool)
SELECT * EXCLUDE (rn) FROM r
WHERE rn <= round_even(15.0 / (SELECT count(DISTINCT tabling_version) FROM pool), 0)"""
VALIDATION_FAILURE_CASES_SQL = RESALE_CTES + """
SELECT record_id, 'month' AS column_name, 'not_null' AS "check", NULL::VARCHAR AS failure_case FROM raw WHERE month IS NULL
UNION ALL SELECT record_id, 'month', 'pattern', month FROM raw
  WHERE month IS NOT NULL AND NOT regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')
UNION ALL SELECT record_id, 'storey_range', 'not_null', NULL FROM raw WHERE storey_range IS NULL
UNION ALL SELECT record_id, 'storey_range', 'pattern', storey_range FROM raw
  WHERE storey_range IS NOT NULL AND NOT regexp_full_match(storey_range, '[0-9]{2} TO [0-9]{2}')
UNION ALL SELECT record_id, 'town', 'not_null', NULL FROM raw WHERE town IS NULL
UNION ALL SELECT record_id, 'flat_type', 'not_null', NULL FROM raw WHERE flat_type IS NULL
UNION ALL SELECT record_id, 'flat_model', 'not_null', NULL FROM raw WHERE flat_model IS NULL"""
VALIDATION_FAILURE_SUMMARY_SQL = (
    "SELECT count(*) AS n_failures, count(DISTINCT record_id) AS n_failed_rows FROM ("
    + VALIDATION_FAILURE_CASES_SQL + ")"
)
LEARNED_DOMAINS_SQL = RESALE_CTES + """
SELECT 'town' AS column_name, town AS value, count(*) AS n FROM raw WHERE town IS NOT NULL GROUP BY 2
UNION ALL SELECT 'flat_type', flat_type, count(*) FROM raw WHERE flat_type IS NOT NULL GROUP BY 2
UNION ALL SELECT 'flat_model', flat_model, count(*) FROM raw WHERE flat_model IS NOT NULL GROUP BY 2"""
DOMAIN_GAPS_SQL = (
    "WITH seen AS (" + LEARNED_DOMAINS_SQL.replace("WITH u AS", "WITH u AS", 1) + """),
allowed AS (SELECT DISTINCT column_name, allowed_value AS value FROM domain_values
            WHERE column_name IN ('town', 'flat_type', 'flat_model'))
SELECT s.column_name, s.value, 'unexpected' AS kind, s.n FROM seen s
WHERE NOT EXISTS (SELECT 1 FROM allowed a WHERE a.column_name = s.column_name AND a.value = s.value)
UNION ALL
SELECT a.column_name, a.value, 'unused', 0 FROM allowed a
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE a.column_name = s.column_name AND a.value = s.value)"""
)
VALUE_SHAPES_SQL = RESALE_CTES + """
, long AS (SELECT 'month' AS column_name, month AS value FROM raw
           UNION ALL SELECT 'storey_range', storey_range FROM raw
           UNION ALL SELECT 'block', block FROM raw)
SELECT column_name, regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '\\pL', 'A', 'g') AS shape,
       count(*) AS count, min(value) AS example
FROM long GROUP BY 1, 2"""
REJECT_REASONS_SQL = RESALE_CTES + """
SELECT record_id, tabling_version, 'validation' AS stage FROM rejected
UNION ALL SELECT record_id, tabling_version, 'out_of_scope' FROM validated
  WHERE NOT coalesce(month BETWEEN '2012-01' AND '2016-12', false)
UNION ALL SELECT record_id, tabling_version, 'composite_duplicate' FROM crejects
UNION ALL SELECT record_id, tabling_version, 'identifier_duplicate' FROM irejects"""
QUALITY_BY_MONTH_SQL = RESALE_CTES + """
SELECT g.month, count(*) AS n_raw,
       coalesce((SELECT count(*) FROM rejected r WHERE r.month = g.month), 0) AS n_failed,
       coalesce((SELECT count(*) FROM cleaned c WHERE c.month = g.month), 0) AS n_cleaned,
       coalesce((SELECT count(*) FROM hashed h WHERE h.month = g.month), 0) AS n_published
FROM good_months g GROUP BY g.month"""
CASE_VARIANTS_SQL = RESALE_CTES + """
, long AS (SELECT 'town' AS column_name, town AS value FROM raw
           UNION ALL SELECT 'flat_type', flat_type FROM raw
           UNION ALL SELECT 'flat_model', flat_model FROM raw
           UNION ALL SELECT 'street_name', street_name FROM raw
           UNION ALL SELECT 'storey_range', storey_range FROM raw),
  norm AS (SELECT column_name, value, trim(lower(value), ' ' || chr(9) || chr(13) || chr(10)) AS normal_form
           FROM long WHERE value IS NOT NULL)
SELECT column_name, normal_form, list_sort(list(DISTINCT value)) AS variants, count(*) AS n_rows
FROM norm GROUP BY 1, 2 HAVING count(DISTINCT value) >= 2"""

PRICE_PER_SQM_BY_TOWN_YEAR_SQL = RESALE_CTES + """
, s AS (SELECT *, CASE WHEN NOT isnan(resale_price) AND NOT isnan(floor_area_sqm) AND floor_area_sqm > 0
                       THEN resale_price / floor_area_sqm END AS per_sqm FROM hashed)
SELECT town, substr(month, 1, 4) AS year, count(*) AS n, count(per_sqm) AS n_priced,
       quantile_cont(per_sqm, 0.5) AS median_price_per_sqm, avg(per_sqm) AS mean_price_per_sqm
FROM s GROUP BY 1, 2"""

STAGE_RETENTION_SQL = RESALE_CTES + """
, n AS (SELECT (SELECT count(*) FROM raw) AS raw, (SELECT count(*) FROM validated) AS validated,
               (SELECT count(*) FROM prepared) AS scope, (SELECT count(*) FROM cleaned) AS cleaned,
               (SELECT count(*) FROM transformed) AS transformed, (SELECT count(*) FROM hashed) AS hashed),
  steps AS (SELECT 'validate' AS step, raw AS before, validated AS after FROM n
            UNION ALL SELECT 'scope', validated, scope FROM n
            UNION ALL SELECT 'composite_dedup', scope, cleaned FROM n
            UNION ALL SELECT 'identifier_dedup', cleaned, transformed FROM n
            UNION ALL SELECT 'hash', transformed, hashed FROM n)
SELECT step, before, after, CASE WHEN before > 0 THEN after / before END AS ratio FROM steps"""
HASH_AUDIT_SQL = RESALE_CTES + """
SELECT (SELECT count(*) FROM hashed) AS n_rows,
       (SELECT count(DISTINCT coalesce(resale_identifier, '<null>')) FROM transformed) AS n_distinct_identifier,
       (SELECT count(DISTINCT coalesce(resale_identifier, '<null>')) FROM hashed) AS n_distinct_hash,
       (SELECT count(*) FROM hashed) = (SELECT count(DISTINCT coalesce(resale_identifier, '<null>')) FROM transformed)
       AND (SELECT count(DISTINCT coalesce(resale_identifier, '<null>')) FROM transformed)
           = (SELECT count(DISTINCT coalesce(resale_identifier, '<null>')) FROM hashed) AS ok"""
EXTRACT_COVERAGE_SQL = RESALE_CTES + """
, cat AS (SELECT tabling_version, first_month, last_month FROM extract_catalog WHERE loaded),
  cal AS (SELECT tabling_version, strftime(unnest(generate_series(strptime(first_month || '-01', '%Y-%m-%d'),
                 strptime(last_month || '-01', '%Y-%m-%d'), INTERVAL 1 MONTH)), '%Y-%m') AS month FROM cat),
  ok AS (SELECT *, coalesce(regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])'), false) AS good FROM raw)
SELECT c.tabling_version,
       (SELECT count(*) FROM ok WHERE ok.tabling_version = c.tabling_version) AS n_rows,
       (SELECT count(*) FROM ok WHERE ok.tabling_version = c.tabling_version AND good AND month < c.first_month)
           AS n_before,
       (SELECT count(*) FROM ok WHERE ok.tabling_version = c.tabling_version AND good AND month > c.last_month)
           AS n_after,
       (SELECT count(*) FROM ok WHERE ok.tabling_version = c.tabling_version AND NOT good) AS n_malformed,
       (SELECT count(*) FROM cal WHERE cal.tabling_version = c.tabling_version AND NOT EXISTS (
            SELECT 1 FROM ok WHERE ok.tabling_version = cal.tabling_version AND ok.month = cal.month))
           AS n_missing_months
FROM cat c"""
SPOT_CHECK_GROUP_SQL = RESALE_CTES + """
, pick AS (SELECT month, town, flat_type FROM identified
           WHERE month IS NOT NULL AND town IS NOT NULL AND flat_type IS NOT NULL
           ORDER BY md5('4:' || month || '|' || town || '|' || flat_type), month, town, flat_type LIMIT 1)
SELECT i.record_id, i.month, i.town, i.flat_type, i.block, i.resale_price, i.avg_price_group, i.resale_identifier
FROM identified i JOIN pick p ON i.month = p.month AND i.town = p.town AND i.flat_type = p.flat_type"""
VALIDATE_SUPPLIED_DOMAINS_SQL = RESALE_CTES + """
, checks AS (
    SELECT record_id, tabling_version, list_filter([
        CASE WHEN month IS NULL THEN 'month:not_null'
             WHEN NOT regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])') THEN 'month:pattern' END,
        CASE WHEN storey_range IS NULL THEN 'storey_range:not_null'
             WHEN NOT regexp_full_match(storey_range, '[0-9]{2} TO [0-9]{2}') THEN 'storey_range:pattern' END,
        CASE WHEN town IS NULL THEN 'town:not_null'
             WHEN town NOT IN (SELECT allowed_value FROM domain_values WHERE column_name = 'town')
             THEN 'town:domain' END,
        CASE WHEN flat_type IS NULL THEN 'flat_type:not_null'
             WHEN flat_type NOT IN (SELECT allowed_value FROM domain_values WHERE column_name = 'flat_type')
             THEN 'flat_type:domain' END,
        CASE WHEN flat_model IS NULL THEN 'flat_model:not_null'
             WHEN flat_model NOT IN (SELECT allowed_value FROM domain_values WHERE column_name = 'flat_model')
             THEN 'flat_model:domain' END
    ], lambda x: x IS NOT NULL) AS failed
    FROM raw
)
SELECT record_id, tabling_version, list_sort(failed) AS failed_checks FROM checks WHERE len(failed) > 0"""

PROFILE_OVERVIEW_SQL = RESALE_CTES + """
, missing AS (
    SELECT (count(*) - count(month)) + (count(*) - count(town)) + (count(*) - count(flat_type))
           + (count(*) - count(block)) + (count(*) - count(street_name)) + (count(*) - count(storey_range))
           + (count(*) - count(floor_area_sqm)) + (count(*) - count(flat_model))
           + (count(*) - count(lease_commence_date)) + (count(*) - count(resale_price))
           + (count(*) - count(tabling_version)) + (count(*) - count(remaining_lease))
           + (count(*) - count(record_id)) AS cells
    FROM raw
)
SELECT count(*) AS n_rows, 13 AS n_columns, (SELECT cells FROM missing) AS n_missing_cells,
       count(*) - count(DISTINCT (month, town, flat_type, block, street_name, storey_range, floor_area_sqm,
                                  flat_model, lease_commence_date, resale_price, tabling_version, remaining_lease))
           AS n_duplicate_rows,
       (SELECT cells FROM missing) / (count(*) * 13) AS pcnt_missing
FROM raw"""
NUMERIC_CORRELATIONS_SQL = RESALE_CTES + """
SELECT 'floor_area_sqm' AS col_a, 'lease_commence_date' AS col_b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS pearson
FROM (SELECT CASE WHEN NOT isnan(floor_area_sqm::DOUBLE) THEN floor_area_sqm::DOUBLE END AS x, CASE WHEN NOT isnan(lease_commence_date::DOUBLE) THEN lease_commence_date::DOUBLE END AS y FROM raw) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'floor_area_sqm' AS col_a, 'remaining_lease' AS col_b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS pearson
FROM (SELECT CASE WHEN NOT isnan(floor_area_sqm::DOUBLE) THEN floor_area_sqm::DOUBLE END AS x, CASE WHEN NOT isnan(remaining_lease::DOUBLE) THEN remaining_lease::DOUBLE END AS y FROM raw) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'floor_area_sqm' AS col_a, 'resale_price' AS col_b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS pearson
FROM (SELECT CASE WHEN NOT isnan(floor_area_sqm::DOUBLE) THEN floor_area_sqm::DOUBLE END AS x, CASE WHEN NOT isnan(resale_price::DOUBLE) THEN resale_price::DOUBLE END AS y FROM raw) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'lease_commence_date' AS col_a, 'remaining_lease' AS col_b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS pearson
FROM (SELECT CASE WHEN NOT isnan(lease_commence_date::DOUBLE) THEN lease_commence_date::DOUBLE END AS x, CASE WHEN NOT isnan(remaining_lease::DOUBLE) THEN remaining_lease::DOUBLE END AS y FROM raw) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'lease_commence_date' AS col_a, 'resale_price' AS col_b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS pearson
FROM (SELECT CASE WHEN NOT isnan(lease_commence_date::DOUBLE) THEN lease_commence_date::DOUBLE END AS x, CASE WHEN NOT isnan(resale_price::DOUBLE) THEN resale_price::DOUBLE END AS y FROM raw) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'remaining_lease' AS col_a, 'resale_price' AS col_b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS pearson
FROM (SELECT CASE WHEN NOT isnan(remaining_lease::DOUBLE) THEN remaining_lease::DOUBLE END AS x, CASE WHEN NOT isnan(resale_price::DOUBLE) THEN resale_price::DOUBLE END AS y FROM raw) WHERE x IS NOT NULL AND y IS NOT NULL"""
PROFILE_HISTOGRAM_SQL = RESALE_CTES + """
, long AS (
SELECT 'floor_area_sqm' AS column_name, CASE WHEN NOT isnan(floor_area_sqm::DOUBLE) THEN floor_area_sqm::DOUBLE END AS v FROM raw
UNION ALL
SELECT 'lease_commence_date' AS column_name, CASE WHEN NOT isnan(lease_commence_date::DOUBLE) THEN lease_commence_date::DOUBLE END AS v FROM raw
UNION ALL
SELECT 'remaining_lease' AS column_name, CASE WHEN NOT isnan(remaining_lease::DOUBLE) THEN remaining_lease::DOUBLE END AS v FROM raw
UNION ALL
SELECT 'resale_price' AS column_name, CASE WHEN NOT isnan(resale_price::DOUBLE) THEN resale_price::DOUBLE END AS v FROM raw
), usable AS (SELECT * FROM long WHERE v IS NOT NULL),
  r AS (SELECT column_name, min(v) AS lo, max(v) AS hi FROM usable GROUP BY 1),
  binned AS (
    SELECT u.column_name,
           CASE WHEN r.hi = r.lo THEN 1 ELSE least(10, 1 + floor(10 * (u.v - r.lo) / (r.hi - r.lo)))::INTEGER END AS bin
    FROM usable u JOIN r USING (column_name)),
  grid AS (SELECT column_name, lo, hi, unnest(range(1, 11)) AS bin FROM r)
SELECT g.column_name, g.bin::INTEGER AS bin, g.lo + (g.bin - 1) * (g.hi - g.lo) / 10 AS lower,
       g.lo + g.bin * (g.hi - g.lo) / 10 AS upper,
       (SELECT count(*) FROM binned b WHERE b.column_name = g.column_name AND b.bin = g.bin) AS count
FROM grid g"""

# Delivery feed: distinct messages, and those passing the rules with the owner's domains.
FEED_CTES = """
WITH msgs AS (
    SELECT * REPLACE (timezone('UTC', delivered_at) AS delivered_at)
    FROM resale_feed QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY delivered_at) = 1
),
passing AS (
    SELECT * FROM msgs
    WHERE coalesce(regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])'), false)
      AND coalesce(regexp_full_match(storey_range, '[0-9]{2} TO [0-9]{2}'), false)
      AND town IN (SELECT allowed_value FROM domain_values WHERE column_name = 'town')
      AND flat_type IN (SELECT allowed_value FROM domain_values WHERE column_name = 'flat_type')
      AND flat_model IN (SELECT allowed_value FROM domain_values WHERE column_name = 'flat_model')
)
"""
FEED_DEDUP_STREAM_SQL = FEED_CTES + "SELECT * FROM msgs"
FEED_VALIDATE_STREAM_SQL = FEED_CTES + "SELECT * FROM passing"
FEED_MONTHLY_COUNTS_STREAM_SQL = FEED_CTES + """
SELECT month,
       count(*) FILTER (WHERE delivered_at < try_strptime(month || '-01', '%Y-%m-%d') + INTERVAL 2 MONTH) AS n_on_time,
       count(*) FILTER (WHERE delivered_at >= try_strptime(month || '-01', '%Y-%m-%d') + INTERVAL 2 MONTH) AS n_late
FROM passing GROUP BY month"""
FEED_LATE_MESSAGES_SQL = FEED_CTES + """
SELECT * FROM passing WHERE delivered_at >= try_strptime(month || '-01', '%Y-%m-%d') + INTERVAL 2 MONTH"""
FEED_UPSERT_STREAM_SQL = FEED_CTES + """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
                     lease_commence_date, remaining_lease
        ORDER BY CASE WHEN resale_price IS NULL OR isnan(resale_price) THEN 1 ELSE 0 END,
                 CASE WHEN NOT isnan(resale_price) THEN resale_price END DESC NULLS LAST,
                 delivered_at, msg_id) AS rn
    FROM passing
) WHERE rn = 1"""
FEED_OUTLIER_FLAGS_STREAM_SQL = RESALE_CTES + """
, msgs AS (
    SELECT * REPLACE (timezone('UTC', delivered_at) AS delivered_at)
    FROM resale_feed QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY delivered_at) = 1
),
passing AS (
    SELECT * FROM msgs
    WHERE coalesce(regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])'), false)
      AND coalesce(regexp_full_match(storey_range, '[0-9]{2} TO [0-9]{2}'), false)
      AND town IN (SELECT allowed_value FROM domain_values WHERE column_name = 'town')
      AND flat_type IN (SELECT allowed_value FROM domain_values WHERE column_name = 'flat_type')
      AND flat_model IN (SELECT allowed_value FROM domain_values WHERE column_name = 'flat_model')
),
q AS (
    SELECT flat_type,
           quantile_cont(CASE WHEN NOT isnan(resale_price) THEN resale_price END, 0.25) AS q1,
           quantile_cont(CASE WHEN NOT isnan(resale_price) THEN resale_price END, 0.75) AS q3
    FROM hashed WHERE month LIKE '2016%' GROUP BY flat_type
),
fences AS (SELECT flat_type, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT p.msg_id, p.month, p.flat_type, p.resale_price, f.lower_fence, f.upper_fence,
       coalesce(NOT isnan(p.resale_price) AND (p.resale_price < f.lower_fence OR p.resale_price > f.upper_fence),
                false) AS is_outlier
FROM passing p LEFT JOIN fences f ON p.flat_type = f.flat_type"""

EXTRACT_REVISION_DIFF_SQL = """
WITH lines AS (
  SELECT * EXCLUDE (line_no), 1 AS b, 0 AS a FROM resale_v4
  UNION ALL BY NAME
  SELECT * EXCLUDE (line_no), 0 AS b, 1 AS a FROM resale_v4_revised)
SELECT * EXCLUDE (a, b), sum(b) AS n_before, sum(a) AS n_after
FROM lines GROUP BY ALL HAVING sum(a) <> sum(b)
"""

TRACE_PUBLISHED_SALES_SQL = RESALE_CTES + f"""
, lines AS (
    SELECT tabling_version, line_no, row_number() OVER (ORDER BY tabling_version, line_no) - 1 AS idx FROM u
),
won AS (
    SELECT record_id, tabling_version,
           first_value(record_id) OVER (PARTITION BY {_COMPOSITE} ORDER BY {_PRICE_RANK}) AS cleaned_id
    FROM prepared
),
published AS (
    SELECT record_id AS cleaned_id,
           first_value(record_id) OVER (PARTITION BY resale_identifier ORDER BY {_PRICE_RANK}) AS published_id
    FROM identified
)
SELECT w.record_id, w.tabling_version, l.line_no, w.cleaned_id, p.published_id
FROM won w JOIN published p USING (cleaned_id) JOIN lines l ON l.idx = substr(w.record_id, 5)::BIGINT"""
_SPACED = r"trim(regexp_replace(lower({}), '[ \t\r\n\x{{00A0}}]+', ' ', 'g'))"
HARMONISE_TO_OWNER_VALUES_SQL = RESALE_CTES + f"""
, fits AS (
    SELECT column_name, {_SPACED.format('allowed_value')} AS form, list(DISTINCT allowed_value) AS fits
    FROM domain_values GROUP BY ALL
)
SELECT r.* REPLACE (
           CASE WHEN list_contains(t.fits, town) THEN town ELSE coalesce(list_min(t.fits), town) END AS town,
           CASE WHEN list_contains(y.fits, flat_type) THEN flat_type ELSE coalesce(list_min(y.fits), flat_type) END AS flat_type,
           CASE WHEN list_contains(m.fits, flat_model) THEN flat_model ELSE coalesce(list_min(m.fits), flat_model) END
               AS flat_model),
       list_filter([CASE WHEN m.fits IS NULL THEN 'flat_model' END, CASE WHEN y.fits IS NULL THEN 'flat_type' END,
                    CASE WHEN t.fits IS NULL THEN 'town' END], lambda x: x IS NOT NULL) AS unmatched
FROM raw r
LEFT JOIN fits t ON t.column_name = 'town' AND t.form = {_SPACED.format('r.town')}
LEFT JOIN fits y ON y.column_name = 'flat_type' AND y.form = {_SPACED.format('r.flat_type')}
LEFT JOIN fits m ON m.column_name = 'flat_model' AND m.form = {_SPACED.format('r.flat_model')}"""
UNMATCHED_VALUES_SQL = f"""
WITH h AS ({HARMONISE_TO_OWNER_VALUES_SQL}), u AS (SELECT *, unnest(unmatched) AS column_name FROM h)
SELECT column_name, CASE column_name WHEN 'town' THEN town WHEN 'flat_type' THEN flat_type ELSE flat_model END AS value,
       count(*) AS n
FROM u GROUP BY ALL"""
DIGEST_RECOVERY_AUDIT_SQL = RESALE_CTES + """
, candidates AS (
    SELECT DISTINCT sha256('S' || lpad(b.i::VARCHAR, 3, '0') || p.i || lpad(m.i::VARCHAR, 2, '0') || t.initial) AS digest
    FROM range(1000) b(i), range(10, 100) p(i), range(1, 13) m(i),
         (SELECT DISTINCT substr(allowed_value, 1, 1) AS initial FROM domain_values
          WHERE column_name = 'town' AND allowed_value <> '') t
),
known AS (SELECT DISTINCT resale_identifier AS digest FROM hashed WHERE resale_identifier IS NOT NULL)
SELECT (SELECT count(*) FROM candidates) AS n_candidates, count(*) AS n_digests, count(c.digest) AS n_recovered,
       count(c.digest) / nullif(count(*), 0) AS pcnt_recovered
FROM known k LEFT JOIN candidates c USING (digest)"""
_FEED_SALE = (
    "month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model, lease_commence_date, remaining_lease"
)
FEED_PRICE_HISTORY_STREAM_SQL = f"""
WITH messages AS (SELECT DISTINCT * FROM resale_feed),
followed AS (
    SELECT *, row_number() OVER sale AS place, lag(resale_price) OVER sale AS price_before
    FROM messages WINDOW sale AS (PARTITION BY {_FEED_SALE} ORDER BY delivered_at, msg_id)
),
opening AS (SELECT * FROM followed WHERE place = 1 OR resale_price IS DISTINCT FROM price_before)
SELECT msg_id, {_FEED_SALE}, resale_price, row_number() OVER sale AS version_no, delivered_at AS valid_from,
       lead(delivered_at) OVER sale AS valid_to
FROM opening WINDOW sale AS (PARTITION BY {_FEED_SALE} ORDER BY delivered_at, msg_id)"""


ORACLE_SQL = {
    "feed_price_history_stream": FEED_PRICE_HISTORY_STREAM_SQL,
    "trace_published_sales": TRACE_PUBLISHED_SALES_SQL,
    "harmonise_to_owner_values": HARMONISE_TO_OWNER_VALUES_SQL,
    "unmatched_values": UNMATCHED_VALUES_SQL,
    "digest_recovery_audit": DIGEST_RECOVERY_AUDIT_SQL,
    "extract_revision_diff": EXTRACT_REVISION_DIFF_SQL,
    "unify_extracts": UNIFY_EXTRACTS_SQL,
    "validate_quarantine": VALIDATE_QUARANTINE_SQL,
    "validation_rejects": VALIDATION_REJECTS_SQL,
    "clean_stage": CLEAN_STAGE_SQL,
    "composite_rejects": COMPOSITE_REJECTS_SQL,
    "transform_stage": TRANSFORM_STAGE_SQL,
    "identifier_rejects": IDENTIFIER_REJECTS_SQL,
    "hash_stage": HASH_STAGE_SQL,
    "resale_end_to_end": HASH_STAGE_SQL,
    "resume_after_stop": HASH_STAGE_SQL,
    "rows_per_version": ROWS_PER_VERSION_SQL,
    "sales_per_month": SALES_PER_MONTH_SQL,
    "flat_model_frequency": FLAT_MODEL_FREQUENCY_SQL,
    "flat_model_long_tail": FLAT_MODEL_LONG_TAIL_SQL,
    "complete_rows": COMPLETE_ROWS_SQL,
    "month_span_per_version": MONTH_SPAN_PER_VERSION_SQL,
    "latest_months_sales": LATEST_MONTHS_SALES_SQL,
    "monthly_count_stats": MONTHLY_COUNT_STATS_SQL,
    "month_gaps": MONTH_GAPS_SQL,
    "year_coverage": YEAR_COVERAGE_SQL,
    "iqr_outliers": IQR_OUTLIERS_SQL,
    "cohort_fences": COHORT_FENCES_SQL,
    "outlier_rate_by_year": OUTLIER_RATE_BY_YEAR_SQL,
    "outlier_rate_overall": OUTLIER_RATE_OVERALL_SQL,
    "group_mean_price": GROUP_MEAN_PRICE_SQL,
    "remaining_lease_text": REMAINING_LEASE_TEXT_SQL,
    "remaining_lease_frequency": REMAINING_LEASE_FREQUENCY_SQL,
    "resale_identifier_derive": RESALE_IDENTIFIER_DERIVE_SQL,
    "hash_lookup": HASH_LOOKUP_SQL,
    "identifier_multiplicity": IDENTIFIER_MULTIPLICITY_SQL,
    "composite_key_multiplicity": COMPOSITE_KEY_MULTIPLICITY_SQL,
    "duplicate_composite_rows": DUPLICATE_COMPOSITE_ROWS_SQL,
    "cross_version_duplicates": CROSS_VERSION_DUPLICATES_SQL,
    "composite_max_ties": COMPOSITE_MAX_TIES_SQL,
    "identifier_collisions": IDENTIFIER_COLLISIONS_SQL,
    "median_price_by_month_type": MEDIAN_PRICE_BY_MONTH_TYPE_SQL,
    "sample_rows": SAMPLE_ROWS_SQL,
    "stratified_sample": STRATIFIED_SAMPLE_SQL,
    "validation_failure_cases": VALIDATION_FAILURE_CASES_SQL,
    "validation_failure_summary": VALIDATION_FAILURE_SUMMARY_SQL,
    "learned_domains": LEARNED_DOMAINS_SQL,
    "domain_gaps": DOMAIN_GAPS_SQL,
    "value_shapes": VALUE_SHAPES_SQL,
    "reject_reasons": REJECT_REASONS_SQL,
    "quality_by_month": QUALITY_BY_MONTH_SQL,
    "case_variants": CASE_VARIANTS_SQL,
    "price_per_sqm_by_town_year": PRICE_PER_SQM_BY_TOWN_YEAR_SQL,
    "stage_retention": STAGE_RETENTION_SQL,
    "profile_overview": PROFILE_OVERVIEW_SQL,
    "numeric_correlations": NUMERIC_CORRELATIONS_SQL,
    "profile_histogram": PROFILE_HISTOGRAM_SQL,
    "hash_audit": HASH_AUDIT_SQL,
    "extract_coverage": EXTRACT_COVERAGE_SQL,
    "spot_check_group": SPOT_CHECK_GROUP_SQL,
    "validate_supplied_domains": VALIDATE_SUPPLIED_DOMAINS_SQL,
    "feed_dedup_stream": FEED_DEDUP_STREAM_SQL,
    "feed_validate_stream": FEED_VALIDATE_STREAM_SQL,
    "feed_monthly_counts_stream": FEED_MONTHLY_COUNTS_STREAM_SQL,
    "feed_upsert_stream": FEED_UPSERT_STREAM_SQL,
    "feed_outlier_flags_stream": FEED_OUTLIER_FLAGS_STREAM_SQL,
    "feed_late_messages": FEED_LATE_MESSAGES_SQL,
}
