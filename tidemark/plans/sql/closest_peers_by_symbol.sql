-- The five symbols whose returns correlate most with each symbol's own.
WITH pairs AS (
    SELECT a.symbol, b.symbol AS peer, count(*) AS n_shared, corr(a.ret, b.ret) AS correlation
    FROM close_returns a JOIN close_returns b ON a.trade_date = b.trade_date AND a.symbol <> b.symbol
    GROUP BY ALL
    HAVING count(*) >= 60 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret)
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer)::INT AS place,
       peer, n_shared, correlation
FROM pairs QUALIFY place <= 5
