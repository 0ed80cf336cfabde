-- with: silver
SELECT vendor_id,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'Curb Mobility, LLC'
                      WHEN 6 THEN 'Myle Technologies Inc' WHEN 7 THEN 'Helix'
                      ELSE 'Unknown vendor' END AS vendor_name
FROM (SELECT DISTINCT vendor_id FROM silver WHERE vendor_id IS NOT NULL)
