-- Each figure of the rule file as written and as a number.
SELECT *, CASE WHEN regexp_full_match(written, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    THEN try_cast(written AS DOUBLE) END AS number
FROM (
    SELECT unnest(['support', 'confidence', 'lift']) AS figure, unnest([support, confidence, lift]) AS written
    FROM imported_rules
)
