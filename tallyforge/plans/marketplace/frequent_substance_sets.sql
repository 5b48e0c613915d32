WITH RECURSIVE contents AS (
    SELECT DISTINCT product_id, entry.cas_number AS item
    FROM (SELECT product_id, unnest(substances) AS entry FROM products)
    WHERE entry.cas_number IS NOT NULL
), baskets AS (
    SELECT count(DISTINCT product_id) AS n FROM contents
), holders(items, product_id) AS (
    SELECT [item], product_id FROM contents
    QUALIFY 100 * count(*) OVER (PARTITION BY item) >= (SELECT n FROM baskets)
    UNION ALL
    SELECT list_append(items, item), product_id FROM holders JOIN contents USING (product_id)
    WHERE item > items[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY items, item) >= (SELECT n FROM baskets)
), itemsets AS (
    SELECT items, count(*) AS basket_count, (SELECT n FROM baskets) AS n FROM holders GROUP BY items
)
SELECT array_to_string(items, ' ') AS itemset, len(items)::INT AS set_size, basket_count, basket_count / n AS support,
       list_max([step FOR step IN [1, 5, 10, 25, 50, 90] IF 100 * basket_count >= step * n]) AS highest_level
FROM itemsets
