-- Ticks below half or above double the (lower) median price of the five ticks on each side.
WITH around AS (
    SELECT symbol, event_time, price, list_sort(list(price) OVER (
               PARTITION BY symbol ORDER BY event_time ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)) AS near
    FROM coin_ticks),
usual AS (SELECT symbol, event_time, price, near[(len(near) + 1) // 2] AS usual_price FROM around WHERE len(near) >= 3)
SELECT * FROM usual WHERE usual_price > 0 AND (price > usual_price + usual_price OR price + price < usual_price)
