FROM ({{steps/current_minutes}}) WHERE isfinite(close) AND close > 0
