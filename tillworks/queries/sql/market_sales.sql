-- The sales under their own country, and once more under the null country that stands for all.
-- uses: sales
SELECT * FROM sales WHERE country IS NOT NULL
UNION ALL SELECT * REPLACE (NULL AS country) FROM sales
