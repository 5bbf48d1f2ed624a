-- The rule file with typed figures and item lists.
SELECT
    nullif(antecedents, '') AS antecedents,
    nullif(consequents, '') AS consequents,
    CASE WHEN regexp_full_match(COLUMNS('support|confidence|lift'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(COLUMNS('support|confidence|lift') AS DOUBLE) END,
    [item FOR item IN [regexp_replace(piece, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
        FOR piece IN split(coalesce(antecedents, ''), ',')] IF item <> ''] AS antecedent_items,
    [item FOR item IN [regexp_replace(piece, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
        FOR piece IN split(coalesce(consequents, ''), ',')] IF item <> ''] AS consequent_items
FROM imported_rules
