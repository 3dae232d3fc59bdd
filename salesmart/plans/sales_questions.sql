-- The six standing questions about sales; each answer is a table of its own.
-- Amounts are added up as decimals, so that no answer depends on the order of the rows.

-- 1. Headline figures.
SELECT count(DISTINCT order_id) AS total_orders,
       count(*) AS total_line_items,
       CAST(round(sum(CAST(sales AS DECIMAL(28,12))), 2) AS DOUBLE) AS total_revenue,
       CAST(round(sum(CAST(profit AS DECIMAL(28,12))), 2) AS DOUBLE) AS total_profit,
       CAST(round(try_divide(100 * sum(CAST(profit AS DECIMAL(18,4))), sum(CAST(sales AS DECIMAL(18,4)))), 2) AS DOUBLE)
           AS overall_profit_margin_pct,
       CAST(round(100 * avg(CAST(discount AS DECIMAL(18,8))), 2) AS DOUBLE) AS avg_discount_pct,
       round(avg(order_to_ship_days), 1) AS avg_ship_days
FROM sales;

-- 2. Month by month.
SELECT order_year, order_month, order_month_name,
       count(DISTINCT order_id) AS orders,
       CAST(round(sum(CAST(sales AS DECIMAL(28,12))), 2) AS DOUBLE) AS monthly_revenue,
       CAST(round(sum(CAST(profit AS DECIMAL(28,12))), 2) AS DOUBLE) AS monthly_profit,
       CAST(round(try_divide(100 * sum(CAST(profit AS DECIMAL(18,4))), sum(CAST(sales AS DECIMAL(18,4)))), 2) AS DOUBLE)
           AS profit_margin_pct
FROM sales
GROUP BY ALL
ORDER BY order_year, order_month;

-- 3. The ten products that earn most; ids that share a name count as one product.
SELECT product_name, sub_category, category,
       CAST(round(sum(CAST(sales AS DECIMAL(28,12))), 2) AS DOUBLE) AS total_revenue,
       CAST(round(sum(CAST(profit AS DECIMAL(28,12))), 2) AS DOUBLE) AS total_profit,
       CAST(round(try_divide(100 * sum(CAST(profit AS DECIMAL(18,4))), sum(CAST(sales AS DECIMAL(18,4)))), 2) AS DOUBLE)
           AS profit_margin_pct,
       sum(quantity) AS units_sold
FROM sales
GROUP BY ALL
ORDER BY total_profit DESC, product_name, sub_category, category
LIMIT 10;

-- 4. Regions, the most profitable first.
SELECT region,
       count(DISTINCT order_id) AS total_orders,
       CAST(round(sum(CAST(sales AS DECIMAL(28,12))), 2) AS DOUBLE) AS total_revenue,
       CAST(round(sum(CAST(profit AS DECIMAL(28,12))), 2) AS DOUBLE) AS total_profit,
       CAST(round(try_divide(100 * sum(CAST(profit AS DECIMAL(18,4))), sum(CAST(sales AS DECIMAL(18,4)))), 2) AS DOUBLE)
           AS profit_margin_pct,
       CAST(round(100 * avg(CAST(discount AS DECIMAL(18,8))), 2) AS DOUBLE) AS avg_discount_pct
FROM sales
GROUP BY region
ORDER BY total_profit DESC;

-- 5. Customer segments; the value of an order is revenue per distinct order.
SELECT segment,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT order_id) AS total_orders,
       CAST(round(sum(CAST(sales AS DECIMAL(28,12))), 2) AS DOUBLE) AS total_revenue,
       CAST(round(sum(CAST(profit AS DECIMAL(28,12))), 2) AS DOUBLE) AS total_profit,
       CAST(round(try_divide(100 * sum(CAST(profit AS DECIMAL(18,4))), sum(CAST(sales AS DECIMAL(18,4)))), 2) AS DOUBLE)
           AS profit_margin_pct,
       CAST(round(try_divide(sum(CAST(sales AS DECIMAL(18,4))), count(DISTINCT order_id)), 2) AS DOUBLE) AS avg_order_value
FROM sales
GROUP BY segment
ORDER BY total_profit DESC;

-- 6. Sub-categories, and whether they make or lose money.
SELECT category, sub_category,
       CAST(round(sum(CAST(sales AS DECIMAL(28,12))), 2) AS DOUBLE) AS total_revenue,
       CAST(round(sum(CAST(profit AS DECIMAL(28,12))), 2) AS DOUBLE) AS total_profit,
       CAST(round(try_divide(100 * sum(CAST(profit AS DECIMAL(18,4))), sum(CAST(sales AS DECIMAL(18,4)))), 2) AS DOUBLE)
           AS profit_margin_pct,
       sum(quantity) AS units_sold,
       CAST(round(100 * avg(CAST(discount AS DECIMAL(18,8))), 2) AS DOUBLE) AS avg_discount_pct,
       if(sum(CAST(profit AS DECIMAL(28,12))) > 0, 'Profitable', 'Loss-Making') AS profit_status
FROM sales
GROUP BY category, sub_category
ORDER BY total_profit DESC;
