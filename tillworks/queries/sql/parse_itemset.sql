-- Each rule's antecedents as written and as items.
SELECT antecedents,
    [item FOR item IN [regexp_replace(piece, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
        FOR piece IN split(coalesce(antecedents, ''), ',')] IF item <> ''] AS antecedent_items
FROM imported_rules
