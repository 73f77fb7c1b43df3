SELECT symbol FROM minute_bars GROUP BY symbol ORDER BY symbol
