-- with: silver
SELECT pickup_year_month, label, count(*) AS trips
FROM (SELECT pickup_year_month, unnest(string_split(invalid_reason, ', ')) AS label
      FROM silver WHERE invalid_reason IS NOT NULL)
GROUP BY pickup_year_month, label
