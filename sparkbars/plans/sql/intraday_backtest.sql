-- with: usable_ticks, minute_series as series, rolling, basic_flags, basic_walk, basic_results
SELECT id AS symbol, bars, signals, buys, sells,
    printf('%.2f', net_profit)::DOUBLE AS net_profit, printf('%.2f', open_value)::DOUBLE AS open_value
FROM basic_results
