-- A population to mine: the baskets that had arrived by the end of each quarter.
-- uses: clean_lines
SELECT part, invoice, description AS item, 0.02 AS min_support, 10 AS min_baskets
FROM clean_lines
JOIN (SELECT DISTINCT date_trunc('quarter', loaded_at)::DATE AS part FROM invoice_lines)
    ON loaded_at < part + INTERVAL 3 MONTH
