-- Every customer's ranks, and the share of spend from them upwards.
-- uses: scorings
SELECT customer_id, recency_days, frequency, monetary, recency_rank, frequency_rank, monetary_rank,
    sum(monetary) OVER (ORDER BY monetary_rank DESC) / sum(monetary) OVER () AS top_share
FROM scorings WHERE kind = 'all'
