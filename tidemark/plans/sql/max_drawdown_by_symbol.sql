-- Each symbol's deepest fall from its greatest close so far.
WITH bars AS (
    SELECT symbol, trade_date, close_price,
           max(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS high
    FROM stg_stock_prices WHERE close_price > 0
), falls AS (
    -- ten-thousandths of a percent, rounded half up in whole numbers
    SELECT *,
           ((2 * ((high - close_price) * 10000)::HUGEINT * 1000000 + (high * 10000)::HUGEINT)
            // (2 * (high * 10000)::HUGEINT)) AS fall
    FROM bars
), troughs AS (
    SELECT * FROM falls
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fall DESC, trade_date) = 1
)
SELECT t.symbol, (t.fall::DECIMAL(26, 0) / 10000)::DECIMAL(22, 4) AS max_drawdown_pct,
       (SELECT max(b.trade_date) FROM bars b
        WHERE b.symbol = t.symbol AND b.trade_date <= t.trade_date AND b.close_price = t.high) AS peak_date,
       t.high AS peak_close, t.trade_date AS trough_date, t.close_price AS trough_close,
       CASE WHEN t.fall > 0 THEN
           (SELECT min(b.trade_date) FROM bars b
            WHERE b.symbol = t.symbol AND b.trade_date > t.trade_date AND b.close_price >= t.high) END AS recovered_on
FROM troughs t
