-- Volatility, beta and correlation with the mean return of all symbols.
SELECT symbol, count(*) AS n_returns, stddev_samp(ret) * sqrt(252) * 100 AS volatility_pct,
       CASE WHEN min(market) < max(market) THEN covar_samp(ret, market) / var_samp(market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(ret) < max(ret) THEN corr(ret, market) END AS correlation
FROM close_returns JOIN (SELECT trade_date, avg(ret) AS market FROM close_returns GROUP BY trade_date) USING (trade_date)
GROUP BY symbol HAVING count(*) >= 2
