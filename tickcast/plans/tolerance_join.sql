-- Matured forecasts paired with every tick of the symbol strictly within 1800 s.
SELECT f.symbol, f.forecast_time, t.event_time, f.predicted_price, f.lower_bound, f.upper_bound, t.price AS actual_price
  FROM coin_forecasts f JOIN coin_ticks t
    ON f.symbol = t.symbol AND abs(epoch_us(f.forecast_time) - epoch_us(t.event_time)) < 1800000000
  WHERE f.forecast_time < TIMESTAMPTZ '2030-07-06 00:00:00+00' - INTERVAL 1 HOUR
