SELECT CAST(count_if(review_score < 1 OR review_score > 5) AS BIGINT) AS invalid_review_score FROM order_reviews
