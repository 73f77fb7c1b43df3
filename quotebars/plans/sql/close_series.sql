SELECT window_start AS time, close AS value FROM minute_bars WHERE symbol = 'ZORVA.XA' ORDER BY time
