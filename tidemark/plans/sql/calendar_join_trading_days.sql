-- Per symbol: calendar trading days without a bar in its span, weekend bars, bars outside the calendar.
WITH cal AS (
  SELECT CAST(DATE '2020-01-01' + CAST(i AS INTEGER) AS DATE) AS d FROM range(3650) t(i)
), cal2 AS (
  SELECT d, dayofweek(d) IN (0, 6) AS is_weekend FROM cal
), bars AS (SELECT DISTINCT symbol, date FROM stock_prices
), spans AS (SELECT symbol, min(date) AS f, max(date) AS l FROM bars GROUP BY symbol
), missing AS (
  SELECT s.symbol, count(*) AS n
  FROM spans s JOIN cal2 c ON c.d BETWEEN s.f AND s.l AND NOT c.is_weekend
  WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.symbol = s.symbol AND b.date = c.d)
  GROUP BY s.symbol
), per_bar AS (
  SELECT b.symbol, count(*) FILTER (WHERE c.is_weekend) AS weekend_bars,
         count(*) FILTER (WHERE c.d IS NULL) AS outside_calendar_bars
  FROM bars b LEFT JOIN cal2 c ON c.d = b.date GROUP BY b.symbol
)
SELECT p.symbol, coalesce(m.n, 0) AS missing_trading_days, p.weekend_bars, p.outside_calendar_bars
FROM per_bar p LEFT JOIN missing m ON m.symbol = p.symbol
