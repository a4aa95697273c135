"""DuckDB SQL stating what the named queries return, over the raw tables.

The raw tables are referenced by name (``weather_lines``, ``quality_dict``,
``emp_lines``, ``dept_lines``, ``text_lines``).  Each statement is an
independent, row-by-row definition of the answer, written from typed values
rather than the Spark column expressions, and is used by the tests to check
the Spark plans.  Queries whose answer is approximate, learned, or depends on
decompressing stored files have no statement here; their tests use exact
round trips, brute force or error bounds instead.
"""

from __future__ import annotations

# --------------------------------------------------------------------------
# Shared fragments (common table expressions)
# --------------------------------------------------------------------------

_ACCEPTED_QUALITY = "('0', '1', '4', '5', '9')"

READINGS_CTE = r"""readings AS (
  SELECT file_path, byte_offset,
    CASE WHEN ok THEN TRY_CAST(substring(value, 16, 4) AS INTEGER) END AS year,
    CASE WHEN ok THEN TRY_CAST(substring(value, 88, 5) AS INTEGER) END AS temperature,
    CASE WHEN ok THEN substring(value, 93, 1) ELSE 'bad' END AS quality,
    value AS raw
  FROM (
    SELECT *, coalesce(length(value) >= 93
        AND regexp_matches(substring(value, 16, 4), '^[0-9]{4}$')
        AND regexp_matches(substring(value, 88, 5), '^[-+0-9][0-9]{4}$'), false) AS ok
    FROM weather_lines
  ) AS w
)"""

VALID_CTE = rf"""valid AS (
  SELECT * FROM readings
  WHERE temperature IS NOT NULL AND temperature <> 9999 AND quality IN {_ACCEPTED_QUALITY}
)"""

LABELS_CTE = r"""labels AS (
  SELECT quality, quality_label FROM (
    SELECT f[1] AS quality, f[2] AS quality_label,
           row_number() OVER (PARTITION BY f[1] ORDER BY line_no DESC) AS rn
    FROM (SELECT line_no, string_split(value, chr(9)) AS f FROM quality_dict) AS s
    WHERE len(f) >= 2 AND f[2] <> ''
  ) AS d WHERE rn = 1
)"""

OBS_CTE = rf"""obs_rows AS (
  SELECT file_path, byte_offset, ingest_ts,
    substring(value, 5, 11) AS station,
    try_strptime(substring(value, 16, 12), '%Y%m%d%H%M') AS observed_at,
    TRY_CAST(substring(value, 16, 4) AS INTEGER) AS year,
    TRY_CAST(substring(value, 88, 5) AS INTEGER) AS temperature,
    substring(value, 93, 1) AS quality
  FROM weather_lines
  WHERE length(value) >= 93
    AND regexp_matches(substring(value, 16, 4), '^[0-9]{{4}}$')
    AND regexp_matches(substring(value, 88, 5), '^[-+0-9][0-9]{{4}}$')
    AND regexp_matches(substring(value, 5, 11), '^[0-9]{{11}}$')
    AND regexp_matches(substring(value, 16, 12), '^[0-9]{{12}}$')
    AND try_strptime(substring(value, 16, 12), '%Y%m%d%H%M') IS NOT NULL
), obs AS (
  SELECT *, (temperature <> 9999 AND quality IN {_ACCEPTED_QUALITY}) AS valid
  FROM (SELECT DISTINCT file_path, byte_offset, ingest_ts, station, observed_at, year,
               temperature, quality FROM obs_rows) AS d
), vobs AS (
  SELECT * FROM obs WHERE valid
)"""

_AMOUNT = r"'^[+-]?[0-9]+(\.[0-9]{1,2})?$'"
_HIRE = r"'^([0-9]{1,2})-([0-9]{1,2})-([0-9]{2}|[0-9]{4})$'"

ACCEPTED_CTE = rf"""emp_split AS (
  SELECT file_path, line_no, value, string_split(value, ',') AS f,
         len(string_split(value, ',')) AS n_fields
  FROM emp_lines
), accepted_raw AS (
  SELECT file_path, line_no, value,
    nullif(f[1], '') AS emp_id, nullif(f[2], '') AS name, nullif(f[3], '') AS job,
    nullif(f[4], '') AS manager_id, nullif(f[5], '') AS hire_date_raw,
    CAST(f[6] AS DECIMAL(18, 2)) AS salary,
    CASE WHEN regexp_matches(f[7], {_AMOUNT}) THEN TRY_CAST(f[7] AS DECIMAL(18, 2)) END AS commission,
    nullif(f[8], '') AS dept_id,
    regexp_replace(coalesce(f[5], ''), '月', '') AS hd
  FROM emp_split
  WHERE value <> '' AND n_fields >= 8 AND regexp_matches(f[6], {_AMOUNT})
), accepted AS (
  SELECT file_path, line_no, value, emp_id, name, job, manager_id, hire_date_raw,
    CASE WHEN regexp_matches(hd, {_HIRE}) THEN TRY_CAST(printf('%04d-%02d-%02d',
      CASE WHEN length(regexp_extract(hd, {_HIRE}, 3)) = 2
           THEN 1950 + ((CAST(regexp_extract(hd, {_HIRE}, 3) AS INTEGER) - 1950) % 100 + 100) % 100
           ELSE CAST(regexp_extract(hd, {_HIRE}, 3) AS INTEGER) END,
      CAST(regexp_extract(hd, {_HIRE}, 2) AS INTEGER),
      CAST(regexp_extract(hd, {_HIRE}, 1) AS INTEGER)) AS DATE) END AS hire_date,
    salary, commission, dept_id
  FROM accepted_raw
)"""

CURRENT_CTE = r"""current_emp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY file_path DESC, line_no DESC) AS rn
    FROM accepted WHERE emp_id IS NOT NULL
  ) AS c WHERE rn = 1
)"""

DEPTS_CTE = r"""depts AS (
  SELECT dept_id, dept_name, city FROM (
    SELECT f[1] AS dept_id, f[2] AS dept_name, f[3] AS city,
           row_number() OVER (PARTITION BY f[1] ORDER BY line_no DESC) AS rn
    FROM (SELECT line_no, string_split(value, ',') AS f FROM dept_lines WHERE value <> '') AS s
    WHERE len(f) >= 3
  ) AS d WHERE rn = 1
)"""

TOKENS_CTE = r"""tokens AS (
  SELECT file_path, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines
), word_counts AS (
  SELECT word, count(*) AS n FROM tokens GROUP BY word
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


# --------------------------------------------------------------------------
# Weather readings and the yearly jobs
# --------------------------------------------------------------------------

PARSED_READINGS = _with(READINGS_CTE) + "SELECT file_path, byte_offset, year, temperature, quality, raw FROM readings"

VALID_READINGS = _with(READINGS_CTE, VALID_CTE) + "SELECT * FROM valid"

SUSPECT_READINGS = _with(READINGS_CTE, VALID_CTE) + "SELECT * FROM valid WHERE temperature > 1000"

SUSPECT_READING_COUNT = _with(READINGS_CTE, VALID_CTE) + (
    "SELECT count(*) AS n FROM valid WHERE temperature > 1000"
)

QUALITY_CODE_COUNTS = _with(READINGS_CTE) + "SELECT quality, count(*) AS n FROM readings GROUP BY quality"

EXPORTED_READING_LINES = _with(READINGS_CTE) + (
    "SELECT coalesce(CAST(year AS VARCHAR), 'null') || ', ' || coalesce(CAST(temperature AS VARCHAR), 'null')"
    " || ', ' || quality AS line FROM readings"
)

YEARLY_MAX_TEMPERATURE = _with(READINGS_CTE, VALID_CTE) + (
    "SELECT year, max(temperature) AS max_temperature FROM valid GROUP BY year"
)

TOP2_TEMPERATURES_BY_YEAR = _with(READINGS_CTE, VALID_CTE) + """SELECT year, temperature FROM (
  SELECT year, temperature, row_number() OVER (PARTITION BY year ORDER BY temperature DESC) AS rn FROM valid
) AS t WHERE rn <= 2"""

QUALITY_LABELS = _with(LABELS_CTE) + "SELECT quality, quality_label FROM labels"

READINGS_WITH_LABELS = _with(READINGS_CTE, LABELS_CTE) + """SELECT r.file_path, r.byte_offset, r.year,
  r.temperature, r.quality, r.raw, l.quality_label
FROM readings AS r LEFT JOIN labels AS l ON r.quality = l.quality"""

TOP2_READINGS_WITH_LABELS = _with(READINGS_CTE, VALID_CTE, LABELS_CTE) + """SELECT t.year, t.temperature,
  t.quality, l.quality_label
FROM (
  SELECT year, temperature, quality,
         row_number() OVER (PARTITION BY year ORDER BY temperature DESC, quality ASC) AS rn
  FROM valid
) AS t LEFT JOIN labels AS l ON t.quality = l.quality
WHERE t.rn <= 2"""

KEYED_CLEAN_RECORDS = _with(READINGS_CTE, VALID_CTE) + "SELECT temperature AS key, raw AS value FROM valid"

WEATHER_LINE_DEFECTS = rf"""SELECT reason, count(*) AS n FROM (
  SELECT CASE
    WHEN value = '' THEN 'blank'
    WHEN length(value) < 93 THEN 'short'
    WHEN NOT regexp_matches(substring(value, 16, 4), '^[0-9]{{4}}$') THEN 'bad_year'
    WHEN NOT regexp_matches(substring(value, 88, 5), '^[-+0-9][0-9]{{4}}$') THEN 'bad_temperature'
    WHEN NOT regexp_matches(substring(value, 5, 11), '^[0-9]{{11}}$') THEN 'bad_station'
    WHEN NOT regexp_matches(substring(value, 16, 12), '^[0-9]{{12}}$')
      OR try_strptime(substring(value, 16, 12), '%Y%m%d%H%M') IS NULL THEN 'bad_datetime'
    WHEN TRY_CAST(substring(value, 88, 5) AS INTEGER) = 9999 THEN 'missing'
    WHEN substring(value, 93, 1) NOT IN {_ACCEPTED_QUALITY} THEN 'rejected_quality'
    ELSE 'ok' END AS reason
  FROM weather_lines
) AS d GROUP BY reason"""

COMPACTED_LINES_BY_FOLDER = (
    r"SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder, value AS line FROM weather_lines"
)

# --------------------------------------------------------------------------
# Observations
# --------------------------------------------------------------------------

LINE_COPIES = """SELECT file_path, byte_offset, any_value(ingest_ts) AS ingest_ts, any_value(value) AS value,
  count(*) AS n_copies
FROM weather_lines GROUP BY file_path, byte_offset"""

DISTINCT_LINES = """SELECT file_path, byte_offset, any_value(ingest_ts) AS ingest_ts, any_value(value) AS value
FROM weather_lines GROUP BY file_path, byte_offset"""

INGESTED_OBSERVATIONS = _with(OBS_CTE) + """SELECT file_path, byte_offset, station, observed_at, year,
  temperature, quality, valid, ingest_ts FROM obs"""

LATEST_OBSERVATION_VERSIONS = _with(OBS_CTE) + """SELECT station, observed_at, temperature, quality, valid,
  file_path, byte_offset, n_versions
FROM (
  SELECT *, row_number() OVER (PARTITION BY station, observed_at
                               ORDER BY ingest_ts DESC, file_path DESC, byte_offset DESC) AS rn,
         count(*) OVER (PARTITION BY station, observed_at) AS n_versions
  FROM obs
) AS d WHERE rn = 1"""

LATE_ARRIVALS_BY_YEAR = _with(OBS_CTE) + """SELECT year, count(*) AS n_lines,
  count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(observed_at) > 30 * 86400000000) AS n_late,
  CAST(floor(max(epoch_us(ingest_ts) - epoch_us(observed_at)) / 3600000000.0) AS BIGINT) AS max_lag_hours
FROM obs GROUP BY year"""

STATION_YEAR_MAX = _with(OBS_CTE) + """SELECT station, year, max(temperature) AS max_temperature
FROM vobs GROUP BY station, year"""

STATION_YEAR_STATS = _with(OBS_CTE) + """SELECT station, year, count(*) AS n, min(temperature) AS min_temperature,
  max(temperature) AS max_temperature, avg(temperature) AS mean_temperature
FROM vobs GROUP BY station, year"""

MONTHLY_MEANS = _with(OBS_CTE) + """SELECT station, year, CAST(month(observed_at) AS INTEGER) AS month,
  count(*) AS n, avg(temperature) AS mean_temperature
FROM vobs GROUP BY station, year, month(observed_at)"""

DAILY_RANGES = _with(OBS_CTE) + """SELECT station, CAST(observed_at AS DATE) AS obs_date,
  min(temperature) AS min_temperature, max(temperature) AS max_temperature,
  max(temperature) - min(temperature) AS temperature_range
FROM vobs GROUP BY station, CAST(observed_at AS DATE)"""

def _element(start: int, width: int, missing: int, first: str = "[0-9]") -> str:
    text, quality = f"substring(l.value, {start}, {width})", f"substring(l.value, {start + width}, 1)"
    return (f"CASE WHEN regexp_full_match({text}, '{first}[0-9]{{{width - 1}}}') AND {quality} IN {_ACCEPTED_QUALITY} "
            f"THEN nullif(CAST({text} AS INTEGER), {missing}) END")


DAILY_WEATHER_SUMMARY = _with(OBS_CTE) + f"""SELECT o.station, CAST(o.observed_at AS DATE) AS obs_date,
  count(*) AS n_lines,
  avg({_element(88, 5, 9999, "[-+0-9]")}) AS mean_temperature,
  avg({_element(94, 5, 9999, "[-+0-9]")}) AS mean_dew_point,
  avg({_element(100, 5, 99999)}) AS mean_pressure,
  max({_element(66, 4, 9999)}) AS max_wind_speed,
  min({_element(79, 6, 999999)}) AS min_visibility
FROM obs AS o JOIN (SELECT DISTINCT file_path, byte_offset, value FROM weather_lines) AS l USING (file_path, byte_offset)
GROUP BY o.station, CAST(o.observed_at AS DATE)"""

HEAT_WAVES = _with(OBS_CTE) + """, days AS (
  SELECT station, CAST(observed_at AS DATE) AS d, max(temperature) AS t FROM vobs GROUP BY ALL
), thresholds AS (
  SELECT station, month(t1.d) AS m, min(t1.t) AS threshold FROM days AS t1
  WHERE (SELECT 10 * count(*) FILTER (WHERE t2.t <= t1.t) >= 9 * count(*) FROM days AS t2
         WHERE t2.station = t1.station AND month(t2.d) = month(t1.d))
  GROUP BY station, month(t1.d)
), hot AS (
  SELECT station, d, t, d - CAST(row_number() OVER (PARTITION BY station ORDER BY d) AS INTEGER) AS run
  FROM days JOIN thresholds USING (station) WHERE m = month(d) AND t > threshold
)
SELECT station, min(d) AS start_date, max(d) AS end_date, CAST(count(*) AS INTEGER) AS n_days,
  max(t) AS peak_temperature
FROM hot GROUP BY station, run HAVING count(*) >= 3"""

YEARLY_RECORD_STATIONS = _with(OBS_CTE) + """, yearly AS (
  SELECT year, max(temperature) AS max_temperature FROM vobs GROUP BY year
)
SELECT y.year, y.max_temperature, count(DISTINCT v.station) AS n_stations, min(v.station) AS station
FROM yearly AS y JOIN vobs AS v ON v.year = y.year AND v.temperature = y.max_temperature
GROUP BY y.year, y.max_temperature"""

TOP10_HOTTEST_STATIONS = _with(OBS_CTE) + """, sy AS (
  SELECT station, year, max(temperature) AS max_temperature FROM vobs GROUP BY station, year
)
SELECT year, station, max_temperature, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY max_temperature DESC) AS INTEGER) AS rank FROM sy
) AS r WHERE rank <= 10"""

STATION_COMPLETENESS = _with(OBS_CTE) + f"""SELECT station, year, count(*) AS n_lines,
  count(*) FILTER (WHERE valid) AS n_valid,
  count(*) FILTER (WHERE temperature = 9999) AS n_missing,
  count(*) FILTER (WHERE temperature <> 9999 AND quality NOT IN {_ACCEPTED_QUALITY}) AS n_rejected,
  CAST(count(*) FILTER (WHERE valid) AS DOUBLE) / count(*) AS valid_share
FROM obs GROUP BY station, year"""

QUALITY_BY_STATION_YEAR = _with(OBS_CTE) + """SELECT station, year, quality, count(*) AS n
FROM obs GROUP BY station, year, quality"""

DISTINCT_STATIONS_BY_YEAR = _with(OBS_CTE) + """SELECT year, count(DISTINCT station) AS n_stations
FROM vobs GROUP BY year"""

MEDIAN_TEMPERATURE_BY_YEAR = _with(OBS_CTE) + """SELECT year, count(*) AS n,
  CAST(median(temperature) AS DOUBLE) AS median_temperature
FROM vobs GROUP BY year"""

TEMPERATURE_HISTOGRAM = _with(OBS_CTE) + """SELECT year, CAST(floor(temperature / 100.0) * 100 AS INTEGER) AS bucket,
  count(*) AS n
FROM vobs GROUP BY year, floor(temperature / 100.0)"""

ROLLING_7DAY_MAX = _with(OBS_CTE) + """, daily AS (
  SELECT station, CAST(observed_at AS DATE) AS obs_date, max(temperature) AS day_max
  FROM vobs GROUP BY station, CAST(observed_at AS DATE)
)
SELECT station, obs_date, max(day_max) OVER (
  PARTITION BY station ORDER BY obs_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
) AS max_7day
FROM daily"""

YEARLY_ANOMALIES = _with(OBS_CTE) + """, sy AS (
  SELECT station, year, avg(temperature) AS mean_temperature FROM vobs GROUP BY station, year
), sm AS (
  SELECT station, avg(temperature) AS station_mean FROM vobs GROUP BY station
)
SELECT sy.station, sy.year, sy.mean_temperature, sm.station_mean,
  sy.mean_temperature - sm.station_mean AS anomaly
FROM sy JOIN sm ON sy.station = sm.station"""

#: Latest position of each station, in thousandths of a degree.
PLACES_CTE = r"""good AS (
  SELECT w.file_path, w.byte_offset, o.station, o.observed_at,
    CASE WHEN regexp_matches(substring(value, 29, 6), '^[-+][0-9]{5}$') THEN CAST(substring(value, 29, 6) AS INTEGER) END AS lat,
    CASE WHEN regexp_matches(substring(value, 35, 7), '^[-+][0-9]{6}$') THEN CAST(substring(value, 35, 7) AS INTEGER) END AS lon
  FROM weather_lines AS w JOIN obs AS o ON w.file_path = o.file_path AND w.byte_offset = o.byte_offset
), places AS (
  SELECT station, lat, lon FROM (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY observed_at DESC, file_path DESC, byte_offset DESC) AS rn
    FROM good WHERE abs(lat) <= 90000 AND abs(lon) <= 180000
  ) AS g WHERE rn = 1
)"""

STATION_DRIFT = YEARLY_ANOMALIES.replace("SELECT sy.station, sy.year, sy.mean", ", yearly AS (SELECT sy.station, sy.year, sy.mean") + """
), """ + PLACES_CTE + """, part AS (
  SELECT y.station, y.year, y.anomaly, radians(p.lat / 1000.0) AS lat, radians(p.lon / 1000.0) AS lon
  FROM yearly AS y JOIN places AS p ON y.station = p.station
  WHERE y.station IN (SELECT station FROM yearly GROUP BY station HAVING count(*) > 1)
)
SELECT a.station, a.year, any_value(a.anomaly) AS anomaly, count(*) AS n_neighbours, avg(b.anomaly) AS neighbour_anomaly,
       any_value(a.anomaly) - avg(b.anomaly) AS drift
FROM part AS a JOIN part AS b ON a.year = b.year AND a.station <> b.station
WHERE 2 * 6371 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2)
      + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) <= 1000
GROUP BY a.station, a.year"""

GLOBAL_TEMPERATURE_INDEX = _with(OBS_CTE, PLACES_CTE) + """, monthly AS (
  SELECT station, year, CAST(month(observed_at) AS INTEGER) AS month, avg(temperature) AS mean
  FROM vobs GROUP BY station, year, month(observed_at)
), normals AS (
  SELECT station, month, avg(mean) AS normal FROM monthly GROUP BY station, month HAVING count(*) > 1
), cells AS (
  SELECT m.year, m.month, count(*) AS n, avg(m.mean - n.normal) AS anomaly,
    CASE WHEN p.lat = 90000 THEN 85 ELSE floor(p.lat / 5000.0) * 5 END AS south,
    CASE WHEN p.lon = 180000 THEN -180 ELSE floor(p.lon / 5000.0) * 5 END AS west
  FROM monthly AS m JOIN normals AS n ON m.station = n.station AND m.month = n.month
  JOIN places AS p ON p.station = m.station GROUP BY m.year, m.month, south, west
)
SELECT year, month, CAST(sum(n) AS BIGINT) AS n_stations, count(*) AS n_cells,
  sum(anomaly * cos(radians(south + 2.5))) / sum(cos(radians(south + 2.5))) AS anomaly
FROM cells GROUP BY year, month"""

BROKEN_RECORDS = _with(OBS_CTE) + """, highs AS (
  SELECT station, ingest_ts, max(temperature) AS temperature FROM vobs GROUP BY station, ingest_ts
)
SELECT * FROM (SELECT *, max(temperature) OVER (PARTITION BY station ORDER BY ingest_ts
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_record FROM highs) AS h
WHERE temperature > previous_record"""

STATION_TRENDS = _with(OBS_CTE) + """, pts AS (
  SELECT station, year, avg(temperature) AS y FROM vobs GROUP BY station, year
)
SELECT station, count(*) AS n_years, regr_slope(y, year - 2000) AS slope,
  regr_intercept(y, year - 2000) AS intercept
FROM pts GROUP BY station HAVING count(*) >= 3"""

DIURNAL_PROFILES = _with(OBS_CTE) + """SELECT station, CAST(hour(observed_at) AS INTEGER) AS hour, count(*) AS n,
  avg(temperature) AS mean_temperature
FROM vobs GROUP BY station, hour(observed_at)"""

STATION_REPORTING_GAPS = _with(OBS_CTE) + """, days AS (
  SELECT DISTINCT station, CAST(observed_at AS DATE) AS d FROM vobs
), pairs AS (
  SELECT station, lag(d) OVER (PARTITION BY station ORDER BY d) AS prev, d FROM days
)
SELECT station, CAST(prev + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(d - INTERVAL 1 DAY AS DATE) AS gap_end,
  CAST(d - prev - 1 AS INTEGER) AS gap_days
FROM pairs WHERE d - prev - 1 >= 1"""

SUSPECT_READINGS_BY_STATION = _with(OBS_CTE) + """SELECT station, year, count(*) AS n_valid,
  count(*) FILTER (WHERE temperature > 1000) AS n_suspect,
  max(temperature) FILTER (WHERE temperature > 1000) AS max_suspect
FROM vobs GROUP BY station, year HAVING count(*) FILTER (WHERE temperature > 1000) > 0"""

LATE_ARRIVALS_BY_INGEST_DATE = r"""SELECT CAST(ingest_ts AT TIME ZONE 'UTC' AS DATE) AS ingest_date,
  count(*) AS n_rows,
  count(*) FILTER (WHERE obs IS NULL) AS n_unreadable,
  count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(obs) > 30 * 86400000000) AS n_late
FROM (
  SELECT ingest_ts, CASE WHEN regexp_matches(substring(value, 16, 12), '^[0-9]{12}$')
                         THEN try_strptime(substring(value, 16, 12), '%Y%m%d%H%M') END AS obs
  FROM weather_lines
) AS d GROUP BY CAST(ingest_ts AT TIME ZONE 'UTC' AS DATE)"""

# --------------------------------------------------------------------------
# Text
# --------------------------------------------------------------------------

WORD_COUNTS = _with(TOKENS_CTE) + "SELECT word, n FROM word_counts"

WORD_COLLOCATIONS = r"""WITH lists AS (
  SELECT regexp_extract_all(value, '[^ \t\n\r\f]+') AS t FROM text_lines
), places AS (
  SELECT t, unnest(range(1, len(t))) AS i FROM lists
), pairs AS (
  SELECT t[i] AS first_word, t[i + 1] AS second_word, count(*) AS n FROM places GROUP BY ALL
)
SELECT first_word, second_word, n,
  CAST(n AS DOUBLE) * sum(n) OVER () / (sum(n) OVER (PARTITION BY first_word) * sum(n) OVER (PARTITION BY second_word)) AS lift
FROM pairs"""

LOG_EVENTS = r"""WITH timed AS (
  SELECT *, CASE WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [A-Z]+ \[[^\]]+\]( .*)?', 's')
    THEN try_strptime(left(value, 19), '%Y-%m-%d %H:%M:%S') END AS logged_at
  FROM text_lines
), placed AS (
  SELECT *, max(line_no) FILTER (logged_at IS NOT NULL) OVER (PARTITION BY file_path ORDER BY line_no) AS event FROM timed
), events AS (
  SELECT file_path, event AS line_no, max(logged_at) AS logged_at, count(*) AS n_lines, arg_min(value, line_no) AS head,
    string_agg(chr(10) || value, '' ORDER BY line_no) FILTER (line_no > event) AS more
  FROM placed WHERE event IS NOT NULL GROUP BY file_path, event
)
SELECT file_path, line_no, logged_at, split_part(head, ' ', 3) AS level, regexp_extract(head, '\[([^\]]+)\]', 1) AS source,
  n_lines, substring(head, strpos(head, ']') + 2) || coalesce(more, '') AS message
FROM events"""

TOP100_WORDS = _with(TOKENS_CTE) + """SELECT word, n, rank FROM (
  SELECT word, n, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank FROM word_counts
) AS r WHERE rank <= 100"""

WORD_COUNTS_BY_FILE = _with(TOKENS_CTE) + "SELECT file_path, word, count(*) AS n FROM tokens GROUP BY file_path, word"

WORD_DOCUMENT_FREQUENCY = _with(TOKENS_CTE) + (
    "SELECT word, count(DISTINCT file_path) AS n_files FROM tokens GROUP BY word"
)

CASE_FOLDED_WORD_COUNTS = _with(TOKENS_CTE) + "SELECT lower(word) AS word, count(*) AS n FROM tokens GROUP BY lower(word)"

# --------------------------------------------------------------------------
# Payroll
# --------------------------------------------------------------------------

DEPARTMENTS = _with(DEPTS_CTE) + "SELECT dept_id, dept_name, city FROM depts"

ACCEPTED_EMPLOYEE_LINES = _with(ACCEPTED_CTE) + """SELECT file_path, line_no, emp_id, name, job, manager_id,
  hire_date_raw, hire_date, salary, commission, dept_id FROM accepted"""

HIRE_DATES = _with(ACCEPTED_CTE) + "SELECT file_path, line_no, hire_date_raw, hire_date FROM accepted"

EMPLOYEES_WITH_DEPARTMENTS = _with(ACCEPTED_CTE, DEPTS_CTE) + """SELECT a.file_path, a.line_no, a.emp_id, a.name,
  a.dept_id, a.salary, d.dept_name, d.city
FROM accepted AS a JOIN depts AS d ON a.dept_id = d.dept_id"""

DEPT_TOTAL_SALARY = _with(ACCEPTED_CTE, DEPTS_CTE) + """SELECT d.dept_id, d.dept_name, d.city,
  CAST(sum(a.salary) AS DOUBLE) AS total_salary
FROM accepted AS a JOIN depts AS d ON a.dept_id = d.dept_id
GROUP BY d.dept_id, d.dept_name, d.city"""

DEPT_HEADCOUNT_AVG_SALARY = _with(ACCEPTED_CTE, DEPTS_CTE) + """SELECT d.dept_id, d.dept_name, d.city,
  count(*) AS headcount, CAST(sum(a.salary) AS DOUBLE) / count(*) AS avg_salary
FROM accepted AS a JOIN depts AS d ON a.dept_id = d.dept_id
GROUP BY d.dept_id, d.dept_name, d.city"""

DEPT_EARLIEST_HIRE = _with(ACCEPTED_CTE, DEPTS_CTE) + """SELECT d.dept_id, d.dept_name, d.city,
  min(a.hire_date) AS earliest_hire
FROM accepted AS a JOIN depts AS d ON a.dept_id = d.dept_id
WHERE a.hire_date IS NOT NULL
GROUP BY d.dept_id, d.dept_name, d.city"""

CITY_TOTAL_SALARY = _with(ACCEPTED_CTE, DEPTS_CTE) + """SELECT d.city, CAST(sum(a.salary) AS DOUBLE) AS total_salary
FROM accepted AS a JOIN depts AS d ON a.dept_id = d.dept_id
GROUP BY d.city"""

PAID_MORE_THAN_MANAGER = _with(ACCEPTED_CTE) + """SELECT coalesce(e.name, '') AS name, CAST(e.salary AS DOUBLE) AS salary
FROM accepted AS e JOIN accepted AS m ON e.manager_id = m.emp_id
WHERE e.manager_id IS NOT NULL AND e.salary > m.salary"""

CURRENT_EMPLOYEES = _with(ACCEPTED_CTE, CURRENT_CTE) + """SELECT emp_id, file_path, line_no, name, job,
  manager_id, hire_date_raw, hire_date, salary, commission, dept_id FROM current_emp"""

#: Accepted lines of the first and the later employee deliveries, whose paths sort after the first.
_ALL_DELIVERIES_CTE = ACCEPTED_CTE.replace(
    "FROM emp_lines", "FROM (SELECT * FROM emp_lines UNION ALL SELECT * FROM emp_changes)")

#: Start of a statement over the accepted lines of all deliveries and the departments.
ALL_DELIVERIES = _with(_ALL_DELIVERIES_CTE, DEPTS_CTE)

MANAGER_PAY_AT_CHANGE = _with(_ALL_DELIVERIES_CTE) + """, versions AS (
  SELECT emp_id, manager_id, salary, dense_rank() OVER (ORDER BY file_path, line_no) AS arrival,
         row_number() OVER (PARTITION BY emp_id ORDER BY file_path, line_no) AS version
  FROM accepted WHERE emp_id IS NOT NULL
)
SELECT e.emp_id, e.version, e.salary, e.manager_id, m.version AS manager_version, m.salary AS manager_salary,
       e.salary > m.salary AS paid_more
FROM versions AS e ASOF LEFT JOIN versions AS m ON e.manager_id = m.emp_id AND e.arrival > m.arrival
WHERE e.manager_id IS NOT NULL"""

PAYROLL_DELIVERY_LEDGER = _with(_ALL_DELIVERIES_CTE) + """, versions AS (
  SELECT *, row_number() OVER arrival AS version, fields IS DISTINCT FROM lag(fields) OVER arrival AS differs
  FROM (SELECT *, {'a': name, 'b': job, 'c': manager_id, 'd': hire_date, 'e': salary, 'f': commission, 'g': dept_id} AS fields
        FROM accepted WHERE emp_id IS NOT NULL) AS a
  WINDOW arrival AS (PARTITION BY emp_id ORDER BY file_path, line_no)
), files AS (
  SELECT file_path, count(*) FILTER (value <> '') AS n_lines
  FROM (SELECT * FROM emp_lines UNION ALL SELECT * FROM emp_changes) AS l GROUP BY file_path
), effects AS (
  SELECT file_path, count(*) FILTER (version = 1) AS n_new, count(*) FILTER (version > 1 AND differs) AS n_changed,
    count(*) FILTER (version > 1 AND NOT differs) AS n_unchanged FROM versions GROUP BY file_path
), staff AS (
  SELECT f.file_path, v.emp_id, arg_max(v.salary, v.version) AS salary
  FROM files AS f JOIN versions AS v ON v.file_path <= f.file_path GROUP BY f.file_path, v.emp_id
), totals AS (
  SELECT file_path, count(*) AS headcount_after, CAST(sum(salary) AS DOUBLE) AS payroll_after FROM staff GROUP BY file_path
)
SELECT file_path, n_lines, n_lines - coalesce(n_new + n_changed + n_unchanged, 0) AS n_rejected, coalesce(n_new, 0) AS n_new,
  coalesce(n_changed, 0) AS n_changed, coalesce(n_unchanged, 0) AS n_unchanged,
  coalesce(headcount_after, 0) AS headcount_after, coalesce(payroll_after, 0) AS payroll_after
FROM files LEFT JOIN effects USING (file_path) LEFT JOIN totals USING (file_path)"""

DEPT_TOTAL_COMPENSATION = _with(ACCEPTED_CTE, CURRENT_CTE, DEPTS_CTE) + """SELECT c.dept_id, count(*) AS headcount,
  CAST(sum(c.salary) AS DOUBLE) AS total_salary,
  CAST(sum(coalesce(c.commission, 0)) AS DOUBLE) AS total_commission,
  CAST(sum(c.salary) + sum(coalesce(c.commission, 0)) AS DOUBLE) AS total_pay
FROM current_emp AS c WHERE c.dept_id IN (SELECT dept_id FROM depts)
GROUP BY c.dept_id"""

TOP3_EARNERS_BY_DEPT = _with(ACCEPTED_CTE, CURRENT_CTE, DEPTS_CTE) + """SELECT dept_id, emp_id, name, salary, rank
FROM (
  SELECT dept_id, emp_id, name, salary,
         CAST(rank() OVER (PARTITION BY dept_id ORDER BY salary DESC) AS INTEGER) AS rank
  FROM current_emp WHERE dept_id IN (SELECT dept_id FROM depts)
) AS r WHERE rank <= 3"""

SALARY_DENSE_RANKS = _with(ACCEPTED_CTE, CURRENT_CTE) + """SELECT emp_id, dept_id, salary,
  CAST(dense_rank() OVER (PARTITION BY dept_id ORDER BY salary DESC) AS INTEGER) AS salary_rank
FROM current_emp WHERE dept_id IS NOT NULL"""

EMPLOYEES_UNKNOWN_DEPARTMENT = _with(ACCEPTED_CTE, CURRENT_CTE, DEPTS_CTE) + """SELECT emp_id, name, dept_id
FROM current_emp AS c
WHERE c.dept_id IS NULL OR NOT EXISTS (SELECT 1 FROM depts AS d WHERE d.dept_id = c.dept_id)"""

DEPARTMENTS_WITHOUT_EMPLOYEES = _with(ACCEPTED_CTE, CURRENT_CTE, DEPTS_CTE) + """SELECT dept_id, dept_name, city
FROM depts AS d
WHERE NOT EXISTS (SELECT 1 FROM current_emp AS c WHERE c.dept_id = d.dept_id)"""

DIRECT_REPORT_COUNTS = _with(ACCEPTED_CTE, CURRENT_CTE) + """SELECT r.manager_id, count(*) AS n_reports,
  CAST(sum(r.salary) AS DOUBLE) AS reports_salary,
  bool_or(m.emp_id IS NOT NULL) AS known
FROM current_emp AS r LEFT JOIN current_emp AS m ON r.manager_id = m.emp_id
WHERE r.manager_id IS NOT NULL AND r.manager_id <> r.emp_id
GROUP BY r.manager_id"""

_CHAIN_WALK = """chain AS (
  SELECT emp_id, emp_id AS node, 0 AS steps, [emp_id] AS path FROM current_emp
  UNION ALL
  SELECT ch.emp_id, c.manager_id, ch.steps + 1, list_append(ch.path, c.manager_id)
  FROM chain AS ch JOIN current_emp AS c ON c.emp_id = ch.node
  WHERE c.manager_id IS NOT NULL AND NOT list_contains(ch.path, c.manager_id)
), ends AS (
  SELECT emp_id, arg_max(node, steps) AS node, max(steps) AS steps FROM chain GROUP BY emp_id
), chains AS (
  SELECT e.emp_id,
    CASE WHEN c.emp_id IS NOT NULL AND c.manager_id IS NULL THEN CAST(e.steps AS INTEGER) END AS depth,
    CASE WHEN c.emp_id IS NOT NULL AND c.manager_id IS NULL THEN e.node END AS top_emp_id,
    NOT (c.emp_id IS NOT NULL AND c.manager_id IS NULL) AS broken
  FROM ends AS e LEFT JOIN current_emp AS c ON c.emp_id = e.node
)"""

MANAGEMENT_CHAIN_DEPTHS = "WITH RECURSIVE " + ",\n".join([ACCEPTED_CTE, CURRENT_CTE, _CHAIN_WALK]) + (
    "\nSELECT emp_id, depth, top_emp_id, broken FROM chains"
)

MANAGER_SUBTREE_SALARIES = "WITH RECURSIVE " + ",\n".join([ACCEPTED_CTE, CURRENT_CTE, _CHAIN_WALK]) + """
, ok AS (
  SELECT c.emp_id, c.salary FROM current_emp AS c JOIN chains AS h ON h.emp_id = c.emp_id WHERE NOT h.broken
)
SELECT ch.node AS emp_id, count(*) AS n_below, CAST(sum(ok.salary) AS DOUBLE) AS salary_below
FROM chain AS ch JOIN ok ON ok.emp_id = ch.emp_id
WHERE ch.steps > 0
GROUP BY ch.node"""

HIRES_BY_YEAR_AND_DEPT = _with(ACCEPTED_CTE, CURRENT_CTE) + """SELECT CAST(year(hire_date) AS INTEGER) AS hire_year,
  dept_id, count(*) AS n_hires
FROM current_emp WHERE hire_date IS NOT NULL GROUP BY year(hire_date), dept_id"""

JOB_SALARY_STATS = _with(ACCEPTED_CTE, CURRENT_CTE) + """SELECT job, count(*) AS n, min(salary) AS min_salary,
  max(salary) AS max_salary, CAST(sum(salary) AS DOUBLE) / count(*) AS avg_salary
FROM current_emp GROUP BY job"""

DUPLICATE_EMPLOYEE_IDS = _with(ACCEPTED_CTE) + """SELECT emp_id, count(*) AS n_lines,
  count(DISTINCT value) AS n_versions, count(DISTINCT salary) > 1 AS salaries_differ
FROM accepted WHERE emp_id IS NOT NULL GROUP BY emp_id HAVING count(*) >= 2"""

MEDIAN_SALARY_BY_DEPT = _with(ACCEPTED_CTE, CURRENT_CTE) + """SELECT dept_id, count(*) AS n,
  CAST(median(salary) AS DOUBLE) AS median_salary
FROM current_emp WHERE dept_id IS NOT NULL GROUP BY dept_id"""

EMPLOYEE_LINE_DEFECTS = _with(ACCEPTED_CTE, DEPTS_CTE) + rf"""SELECT reason, count(*) AS n FROM (
  SELECT CASE
    WHEN s.value = '' THEN 'blank'
    WHEN s.n_fields < 8 THEN 'short'
    WHEN NOT regexp_matches(s.f[6], {_AMOUNT}) THEN 'bad_salary'
    WHEN nullif(s.f[1], '') IS NULL THEN 'no_emp_id'
    WHEN nullif(s.f[8], '') IS NULL OR nullif(s.f[8], '') NOT IN (SELECT dept_id FROM depts) THEN 'unknown_department'
    WHEN a.hire_date IS NULL THEN 'bad_hire_date'
    WHEN nullif(s.f[4], '') IS NOT NULL
         AND nullif(s.f[4], '') NOT IN (SELECT emp_id FROM accepted WHERE emp_id IS NOT NULL) THEN 'unknown_manager'
    ELSE 'ok' END AS reason
  FROM emp_split AS s
  LEFT JOIN accepted AS a ON a.file_path = s.file_path AND a.line_no = s.line_no AND a.value = s.value
) AS d GROUP BY reason"""
