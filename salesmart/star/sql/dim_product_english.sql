SELECT DISTINCT product_id, product_category_name, product_name_lenght, product_description_lenght,
    (
        SELECT min(product_category_name_english) FROM category_translation t
        WHERE t.product_category_name = p.product_category_name
    ) AS product_category_name_english
FROM products p
