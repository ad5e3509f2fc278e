WITH best AS (SELECT * FROM region_totals ORDER BY revenue DESC, region_id LIMIT 1),
worst AS (SELECT * FROM region_totals ORDER BY revenue, region_id DESC LIMIT 1)
SELECT best.region_id AS best_region_id, best.region_name AS best_region_name,
       best.revenue AS best_revenue, best.mean_basket AS best_mean_basket,
       worst.region_id AS worst_region_id, worst.region_name AS worst_region_name,
       worst.revenue AS worst_revenue, worst.mean_basket AS worst_mean_basket,
       (best.revenue / nullif(worst.revenue, 0) - 1) * 100 AS gap_pct
FROM best JOIN worst ON best.region_id <> worst.region_id
