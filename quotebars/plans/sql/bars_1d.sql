SELECT {{steps/bar_columns}} FROM ({{steps/timed_ticks}}) WHERE window_label = '1d' GROUP BY ALL
