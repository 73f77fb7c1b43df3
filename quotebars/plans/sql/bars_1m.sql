SELECT {{steps/bar_columns}} FROM ({{steps/timed_ticks}}) WHERE window_label = '1m' GROUP BY ALL
