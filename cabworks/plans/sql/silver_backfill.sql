-- with: silver
SELECT * FROM silver
