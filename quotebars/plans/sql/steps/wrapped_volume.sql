CAST((sum(volume) + 9223372036854775808) % 18446744073709551616 - 9223372036854775808 AS BIGINT)
