-- The rows of {cells}, whose series are told apart by {keys}, with gaps filled by column position.
SELECT * EXCLUDE (value, p, p0, v0, p1, v1),
       CASE WHEN value IS NOT NULL THEN value
            WHEN p1 IS NULL THEN v0
            ELSE (v1 - v0) / (p1 - p0) * (p - p0) + v0 END AS value,
       CASE WHEN value IS NOT NULL THEN 'observed'
            WHEN p0 IS NULL THEN 'missing'
            WHEN p1 IS NULL THEN 'carried'
            ELSE 'interpolated' END AS origin
FROM (
    SELECT *,
           max(p) FILTER (value IS NOT NULL) OVER earlier AS p0, last_value(value IGNORE NULLS) OVER earlier AS v0,
           min(p) FILTER (value IS NOT NULL) OVER later AS p1, first_value(value IGNORE NULLS) OVER later AS v1
    FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY year) AS p FROM {cells})
    WINDOW earlier AS (PARTITION BY {keys} ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY {keys} ORDER BY p ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
