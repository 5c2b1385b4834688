-- Returns on the previous close, if that is at most a week older.
SELECT symbol, trade_date, close_price / before - 1 AS ret
FROM (SELECT symbol, trade_date, close_price, lag(close_price) OVER w AS before, lag(trade_date) OVER w AS day_before
      FROM split_adjusted_prices WHERE close_price > 0
      WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
WHERE trade_date - day_before <= 7
