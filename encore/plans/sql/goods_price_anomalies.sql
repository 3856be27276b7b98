-- Goods with well-formed prices where the shop price or the price exceeds the market price.
WITH g AS (SELECT f FROM (SELECT CASE WHEN value <> '' AND rtrim(value, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ';'), ';') END AS f FROM goods_feed) WHERE len(f) >= 12),
p AS (SELECT f[1] AS goods_id, f[4] AS price, f[5] AS shop_price, f[6] AS market_price FROM g
      WHERE regexp_full_match(f[4], '[0-9]+\.[0-9]{2}') AND regexp_full_match(f[5], '[0-9]+\.[0-9]{2}')
        AND regexp_full_match(f[6], '[0-9]+\.[0-9]{2}')),
i AS (SELECT *, concat_ws(',',
          CASE WHEN CAST(shop_price AS DECIMAL(38,2)) > CAST(market_price AS DECIMAL(38,2)) THEN 'shop_price_above_market' END,
          CASE WHEN CAST(price AS DECIMAL(38,2)) > CAST(market_price AS DECIMAL(38,2)) THEN 'price_above_market' END) AS issue
      FROM p)
SELECT * FROM i WHERE issue <> ''
