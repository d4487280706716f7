SELECT order_id, try_cast(review_score AS INT) AS review_score, review_comment, review_created_at
FROM raw_reviews AS raw
WHERE regexp_full_match(raw.review_score, '[1-5]')
