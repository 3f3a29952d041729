-- DuckDB measures edit distance in bytes, so other characters are first replaced by one byte. That
-- is exact as long as the common domains are ASCII.
-- uses: known_addresses
WITH common AS (
    SELECT domain AS meant, count(*) AS size
    FROM known_addresses
    GROUP BY domain
    HAVING count(*) * 100 >= (SELECT count(*) FROM known_addresses)
),
rare AS (
    SELECT *, regexp_replace(domain, '[^[:ascii:]]', '@', 'g') AS narrow
    FROM known_addresses ANTI JOIN common ON domain = meant
)
SELECT
    address, domain,
    address[:length(address) - length(domain)] || meant AS suggestion,
    levenshtein(narrow, meant)::INTEGER AS distance
FROM rare JOIN common ON levenshtein(narrow, meant) <= 2
QUALIFY row_number() OVER (PARTITION BY address ORDER BY distance, size DESC, meant) = 1
