SELECT *, baskets / baskets_a AS confidence_a_to_b, baskets / baskets_b AS confidence_b_to_a,
    baskets * (SELECT count(DISTINCT order_id) FROM basket_members) / (baskets_a * baskets_b)
        AS lift
FROM basket_pairs WHERE product_a < product_b AND baskets >= 3
