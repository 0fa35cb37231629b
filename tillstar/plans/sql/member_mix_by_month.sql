-- Per sale month: how many sales and how much revenue came from members.
WITH monthly AS (
  SELECT date_trunc('month', date) AS month,
         customer_type = 'Member' AS member,
         CAST(total AS DECIMAL(18, 4)) AS total
  FROM fact_sales
  WHERE date IS NOT NULL
)
SELECT CAST(month AS DATE) AS sale_month,
       count(*) AS sales,
       count(CASE WHEN member THEN 1 END) AS member_sales,
       CAST(sum(total) AS DOUBLE) AS revenue,
       CAST(sum(CASE WHEN member THEN total ELSE 0 END) AS DOUBLE) AS member_revenue
FROM monthly
GROUP BY month
ORDER BY sale_month
