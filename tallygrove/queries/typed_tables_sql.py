"""DuckDB SQL equivalents of the queries in :mod:`tallygrove.queries.typed_tables`."""

# Append to a WITH clause that defines the samples(name, x) CTE.
_HISTOGRAMS = """, ranges AS (
    SELECT name, CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS padding,
           coalesce(min(x) - padding, 0) AS lo, coalesce(max(x) + padding, 1) AS hi
    FROM samples GROUP BY name
), bins AS (
    SELECT name, bin::INT AS bin, lo + bin * ((hi - lo) / 30) AS bin_lo,
           CASE WHEN bin = 29 THEN hi ELSE lo + (bin + 1) * ((hi - lo) / 30) END AS bin_hi
    FROM (SELECT *, unnest(range(30)) AS bin FROM ranges)
)
SELECT b.name AS {name}, bin, bin_lo, bin_hi, count(x) AS n
FROM bins b LEFT JOIN samples s ON s.name IS NOT DISTINCT FROM b.name AND x >= bin_lo AND (x < bin_hi OR bin = 29)
GROUP BY ALL
"""

ORDER_TOTAL_HISTOGRAM = """
WITH samples AS (
    SELECT 'o_totalprice' AS name, o_totalprice AS x FROM orders
    WHERE COLUMNS(* EXCLUDE o_orderdate) IS NOT NULL AND isfinite(o_totalprice)
    UNION ALL SELECT 'o_totalprice', NULL
)""" + _HISTOGRAMS.format(name="column_name")

NUMERIC_HISTOGRAM = """
WITH samples AS (
    SELECT name, CASE WHEN isfinite(number) THEN number END AS x FROM student_records
    UNPIVOT INCLUDE NULLS (
        number FOR name IN (record_id, hours, attendance, absences, prior_grade, forecast_score, score))
)""" + _HISTOGRAMS.format(name="column_name")

_TUTORED_TEXT = (
    "CASE tutored WHEN true THEN 'True' WHEN false THEN 'False' END AS tutored"
)

TOP_CATEGORIES = f"""
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INT AS rank, value,
       count(*) AS n
FROM (SELECT * REPLACE ({_TUTORED_TEXT}) FROM student_records)
UNPIVOT (value FOR column_name IN (sheet, school, programme, mentor, tutored, forecast_standing, standing))
GROUP BY column_name, value QUALIFY rank <= 10
"""

_WITH_SCORABLE = """
WITH scorable AS (
    SELECT * FROM student_records
    WHERE isfinite(hours) AND isfinite(attendance) AND isfinite(prior_grade) AND absences IS NOT NULL
          AND school IS NOT NULL AND programme IS NOT NULL AND tutored IS NOT NULL
)"""

COMPLETE_CASES = f"""{_WITH_SCORABLE}
SELECT record_id, hours, attendance, absences, prior_grade, school, programme, tutored,
       CASE WHEN isfinite(s.score) THEN s.score END AS score, coalesce(isfinite(s.score), false) AS trainable
FROM scorable s
"""

LABEL_ENCODE = f"""{_WITH_SCORABLE}
SELECT record_id, standing, (dense_rank() OVER (ORDER BY standing) - 1)::INT AS code
FROM scorable WHERE standing IS NOT NULL
"""

FEATURE_ENCODE = f"""{_WITH_SCORABLE}, cells AS (
    SELECT record_id, recorded_on, unnest(range(7)) AS place,
           unnest(['hours', 'attendance', 'absences', 'prior_grade',
                   'school=' || school, 'programme=' || programme, 'tutored=' || tutored]) AS feature,
           unnest([hours, attendance, absences, prior_grade, 1, 1, 1]) AS value
    FROM (SELECT * REPLACE ({_TUTORED_TEXT}) FROM scorable)
), slots AS (
    SELECT feature, (row_number() OVER (ORDER BY place, feature) - 1)::INT AS slot
    FROM cells WHERE place < 4 OR recorded_on < DATE '2025-03-24' GROUP BY place, feature
)
SELECT record_id, slot, feature, value FROM cells JOIN slots USING (feature) WHERE value != 0
"""

PREDICTION_RESIDUALS = """
SELECT record_id, sheet, score AS actual, forecast_score AS predicted, forecast_score - score AS error
FROM student_records WHERE isfinite(score) AND isfinite(forecast_score)
"""

RESIDUAL_HISTOGRAM = f"""
WITH samples AS (SELECT sheet AS name, error AS x FROM ({PREDICTION_RESIDUALS}))""" + _HISTOGRAMS.format(
    name="sheet"
)

PREDICTION_DISTRIBUTION = """
SELECT sheet, forecast_standing AS predicted, count(*) AS n,
       row_number() OVER (PARTITION BY sheet ORDER BY count(*) DESC, forecast_standing)::INT AS rank
FROM student_records WHERE forecast_standing IS NOT NULL GROUP BY sheet, forecast_standing
"""
