-- Every account offers its id to its neighbours, and each node passes on the lowest id that it has heard of.
WITH RECURSIVE links AS (
    SELECT DISTINCT customer_id, 'account ' || customer_id AS account, 'buyer ' || customer_unique_id AS buyer
    FROM (FROM raw_customers UNION ALL BY NAME FROM customer_updates)
    WHERE customer_id IS NOT NULL
), arcs (sender, receiver) AS (
    SELECT account, buyer FROM links WHERE buyer IS NOT NULL
    UNION ALL
    SELECT buyer, account FROM links WHERE buyer IS NOT NULL
), lowest (node, group_id) USING KEY (node) AS (
    SELECT DISTINCT account, customer_id FROM links
    UNION ALL
    SELECT receiver, min(news.group_id)
    FROM lowest AS news
    JOIN arcs ON sender = news.node
    LEFT JOIN recurring.lowest AS known ON known.node = receiver
    WHERE known.group_id IS NULL OR news.group_id < known.group_id
    GROUP BY receiver
), members AS (
    SELECT customer_id, buyer, group_id FROM links JOIN lowest ON node = account
)
SELECT DISTINCT customer_id, group_id, account_count, buyer_id_count
FROM members
JOIN (
    SELECT group_id, count(DISTINCT customer_id) AS account_count, count(DISTINCT buyer) AS buyer_id_count
    FROM members
    GROUP BY group_id
) USING (group_id)
