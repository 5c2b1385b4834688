-- Per series and extract, changes against the extract before over the last twelve months.
WITH readings AS (
    SELECT series_id, extract_date, date, value FROM econ_indicators WHERE extract_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, extract_date, date
                               ORDER BY loaded_at DESC NULLS LAST, value DESC NULLS LAST) = 1
), extracts AS (
    SELECT series_id, extract_date, lag(extract_date) OVER (PARTITION BY series_id ORDER BY extract_date) AS previous_extract
    FROM (SELECT DISTINCT series_id, extract_date FROM readings)
), compared AS (
    SELECT e.series_id, e.extract_date, abs(n.value - o.value) AS change, abs(o.value) AS base
    FROM extracts e
    JOIN readings n ON n.series_id IS NOT DISTINCT FROM e.series_id AND n.extract_date = e.extract_date
    JOIN readings o ON o.series_id IS NOT DISTINCT FROM e.series_id AND o.extract_date = e.previous_extract AND o.date = n.date
    WHERE n.value IS NOT NULL AND o.value IS NOT NULL
      AND n.date > e.extract_date - INTERVAL 12 MONTH AND n.date <= e.extract_date
)
SELECT e.series_id, e.extract_date, e.previous_extract,
       count(c.change) AS n_compared, count(c.change) FILTER (c.change > 0) AS n_revised,
       sum(c.change)::DOUBLE / nullif(count(c.change), 0) AS mean_abs_change,
       max(c.change)::DECIMAL(19, 4) AS max_abs_change,
       avg(c.change::DOUBLE / c.base::DOUBLE * 100) FILTER (c.base <> 0) AS mean_abs_pct_change
FROM extracts e LEFT JOIN compared c
  ON c.series_id IS NOT DISTINCT FROM e.series_id AND c.extract_date = e.extract_date
WHERE e.previous_extract IS NOT NULL
GROUP BY ALL
