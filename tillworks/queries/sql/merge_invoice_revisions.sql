-- The raw lines with the highest revision of each invoice in its place.
WITH newest AS (
    SELECT DISTINCT * FROM invoice_revisions QUALIFY revision = max(revision) OVER (PARTITION BY invoice)
)
SELECT *, NULL::INTEGER AS revision FROM invoice_lines ANTI JOIN newest USING (invoice)
UNION ALL BY NAME
SELECT * EXCLUDE (line_no, voided) FROM newest
WHERE invoice NOT IN (SELECT invoice FROM newest WHERE voided)
