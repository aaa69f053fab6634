-- Rows and mean spike label per product.
SELECT product_id, COUNT(*)::BIGINT AS rows, AVG(label::DOUBLE) AS label_rate
FROM bar_features
GROUP BY product_id
