-- with: silver
SELECT 'fct_trips' AS dataset, 'vendor_id' AS column_name, CAST(vendor_id AS BIGINT) AS key_value,
       count(*) AS rows
FROM silver WHERE vendor_id IS NOT NULL
  AND vendor_id NOT IN (SELECT vendor_id FROM silver WHERE vendor_id IS NOT NULL)
GROUP BY vendor_id
