SELECT window_start AS time, volume_sum AS value FROM minute_bars WHERE symbol = 'ZORVA.XA' ORDER BY time
