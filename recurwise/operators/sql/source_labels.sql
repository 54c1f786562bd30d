-- One label per class of spellings that differ only in case and white space.
WITH v AS (
    SELECT 'region' AS dimension, region AS value FROM raw_accounts UNION ALL SELECT 'region', region FROM raw_marketing_spend
    UNION ALL SELECT 'segment', segment FROM raw_accounts
    UNION ALL SELECT 'channel', acquisition_channel FROM raw_accounts UNION ALL SELECT 'channel', channel FROM raw_marketing_spend
), t AS (
    SELECT dimension, value, trim(regexp_replace(value, '[ \t\r\n]+', ' ', 'g'), ' ') AS tidy, count(*) AS n
    FROM v WHERE value IS NOT NULL GROUP BY ALL
), f AS (
    SELECT dimension, tidy, row_number() OVER (PARTITION BY dimension, lower(tidy) ORDER BY sum(n) DESC, tidy) AS place
    FROM t GROUP BY dimension, tidy
)
SELECT t.dimension, t.value, f.tidy AS label, t.n AS row_count
FROM t JOIN f ON f.dimension = t.dimension AND lower(f.tidy) = lower(t.tidy) AND f.place = 1
