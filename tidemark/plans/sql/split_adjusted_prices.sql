-- Staged bars on the share basis of 2027-01-04.
WITH kept AS (
    SELECT *, coalesce(extract_date, max(date) OVER (PARTITION BY symbol, loaded_at)) AS reflected FROM stock_prices
    QUALIFY row_number() OVER (
        PARTITION BY symbol, date
        ORDER BY loaded_at DESC NULLS LAST, extract_date DESC NULLS LAST, close_price DESC NULLS LAST,
                 open_price DESC NULLS LAST, high_price DESC NULLS LAST, low_price DESC NULLS LAST,
                 volume DESC NULLS LAST) = 1
), factors AS (
    SELECT k.symbol, k.date, product(s.new_shares / s.old_shares) AS factor
    FROM kept k JOIN (SELECT DISTINCT * FROM stock_splits WHERE new_shares > 0 AND old_shares > 0) s
      ON s.symbol = k.symbol AND s.ex_date > k.date AND s.ex_date > k.reflected AND s.ex_date <= DATE '2027-01-04'
    GROUP BY ALL
)
SELECT symbol, date AS trade_date, coalesce(factor, 1)::DOUBLE AS split_factor,
       open_price::DOUBLE / split_factor AS open_price, high_price::DOUBLE / split_factor AS high_price,
       low_price::DOUBLE / split_factor AS low_price, close_price::DOUBLE / split_factor AS close_price,
       volume * split_factor AS volume
FROM kept LEFT JOIN factors USING (symbol, date)
