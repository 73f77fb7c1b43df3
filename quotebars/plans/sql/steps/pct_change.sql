CASE WHEN first_open <> 0 AND isfinite((last_close - first_open) / first_open * 100 * 100)
    THEN round_even((last_close - first_open) / first_open * 100 * 100, 0) / 100 + 0.0
END
