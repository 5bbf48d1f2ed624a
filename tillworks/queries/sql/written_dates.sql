-- Every date text of the raw lines and their revisions, as read in each written form.
SELECT
    invoicedate,
    CASE WHEN regexp_full_match(invoicedate, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
        AND invoicedate >= '0001' THEN try_cast(invoicedate AS TIMESTAMP) END AS iso,
    CASE WHEN regexp_full_match(invoicedate, '\d\d/\d\d/\d{4} \d\d:\d\d')
        THEN try_strptime(invoicedate, '%d/%m/%Y %H:%M') END AS slashed,
    CASE WHEN regexp_full_match(invoicedate, '\d\d\.\d\d\.\d{4} \d\d:\d\d:\d\d')
        THEN try_strptime(invoicedate, '%d.%m.%Y %H:%M:%S') END AS dotted
FROM (SELECT invoicedate FROM invoice_lines UNION SELECT invoicedate FROM invoice_revisions)
