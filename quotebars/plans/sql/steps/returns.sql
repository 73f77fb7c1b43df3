FROM ({{steps/priced_days}}) WHERE daily_return IS NOT NULL
