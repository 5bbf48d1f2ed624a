-- Every product's ten strongest companions.
-- uses: item_pairs, build_baskets
SELECT product,
    row_number() OVER (PARTITION BY product ORDER BY lift DESC, together DESC, partner)::INTEGER AS position,
    partner, together, together / product_baskets AS confidence, lift
FROM (
    SELECT *, together * (SELECT count(*) FROM build_baskets) / (product_baskets * partner_baskets) AS lift
    FROM item_pairs
)
QUALIFY position <= 10
