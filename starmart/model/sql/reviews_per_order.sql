SELECT order_id, avg(review_score) AS review_score
FROM clean_reviews
GROUP BY order_id
