-- Last year's strongest tenth of stocks against all stocks.
WITH closes AS (
    SELECT symbol, date_trunc('month', trade_date)::DATE AS month, arg_max(close_price, trade_date) AS close
    FROM split_adjusted_prices WHERE close_price > 0 GROUP BY ALL
), stocks AS (
    SELECT (l.month + INTERVAL 1 MONTH)::DATE AS month, l.symbol, round(l.close / b.close, 9) AS strength,
           coalesce(n.close / l.close - 1, 0) AS ret
    FROM closes l JOIN closes b ON b.symbol = l.symbol AND b.month = l.month - INTERVAL 12 MONTH
    LEFT JOIN closes n ON n.symbol = l.symbol AND n.month = l.month + INTERVAL 1 MONTH
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY strength DESC, symbol)
              <= ceil(count(*) OVER (PARTITION BY month) / 10) AS held
    FROM stocks WHERE month <= (SELECT max(month) FROM closes)
), months AS (
    SELECT month, count(*) AS n_eligible, count(*) FILTER (held) AS n_held,
           avg(ret) FILTER (held) AS held_return, avg(ret) AS all_return
    FROM ranked GROUP BY month
)
SELECT *, product(1 + held_return) OVER (ORDER BY month) AS held_growth,
       product(1 + all_return) OVER (ORDER BY month) AS all_growth
FROM months
