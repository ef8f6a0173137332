"""Named queries about customers and products over a folder of Parquet tables.

Each takes ``(spark, folder)``, where ``folder`` holds ``invoice_lines.parquet``, and
returns a DataFrame.  Beside each is DuckDB SQL that states the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmatch.operators.baskets import companions, recommendations
from salesmatch.operators.customers import cohort_retention, rfm_scores
from salesmatch.operators.demand import demand_forecast
from salesmatch.operators.prices import price_periods
from salesmatch.operators.returns import trace_returns
from salesmatch.queries.sales import PRICE_SQL
from salesmatch.sources.tables import read_table

_COMPANIONS_CTE = """
baskets AS (SELECT DISTINCT InvoiceNo, StockCode FROM invoice_lines WHERE Quantity > 0 AND InvoiceNo IS NOT NULL AND StockCode IS NOT NULL),
sizes AS (SELECT StockCode, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (SELECT a.StockCode AS a, b.StockCode AS b, count(*) AS together FROM baskets a JOIN baskets b USING (InvoiceNo)
          WHERE a.StockCode <> b.StockCode GROUP BY 1, 2),
companions AS (
  SELECT a AS StockCode, b AS companion_code, together AS invoices_together, x.n + y.n - together AS either,
         together / (x.n + y.n - together)::DOUBLE AS similarity,
         CAST(row_number() OVER (PARTITION BY a ORDER BY together / (x.n + y.n - together)::DOUBLE DESC, together DESC, b) AS INTEGER) AS companion_rank
  FROM pairs JOIN sizes x ON a = x.StockCode JOIN sizes y ON b = y.StockCode
  QUALIFY companion_rank <= 5)
"""

PRODUCT_COMPANIONS_SQL = f"""
WITH {_COMPANIONS_CTE}
SELECT StockCode, companion_rank, companion_code, invoices_together, similarity FROM companions
"""

CUSTOMER_RECOMMENDATIONS_SQL = f"""
WITH {_COMPANIONS_CTE},
bought AS (SELECT DISTINCT CustomerID, StockCode FROM invoice_lines WHERE Quantity > 0 AND CustomerID IS NOT NULL AND StockCode IS NOT NULL),
scores AS (SELECT CustomerID, companion_code, CAST(sum(1000000 * invoices_together // either) AS BIGINT) AS score
           FROM bought JOIN companions USING (StockCode) GROUP BY 1, 2)
SELECT CustomerID, CAST(row_number() OVER (PARTITION BY CustomerID ORDER BY score DESC, companion_code) AS INTEGER) AS recommendation_rank,
       companion_code AS recommended_code, score
FROM scores ANTI JOIN bought ON scores.CustomerID = bought.CustomerID AND companion_code = bought.StockCode
QUALIFY recommendation_rank <= 10
"""

TRACED_RETURNS_SQL = """
WITH returns AS (SELECT *, row_number() OVER () AS row FROM invoice_lines WHERE Quantity < 0),
known AS (SELECT r.row, max(CASE WHEN l.Quantity > 0 THEN l.InvoiceDate END) AS last_purchase,
                 CAST(sum(CASE WHEN l.Quantity > 0 THEN l.Quantity ELSE 0 END) AS BIGINT) AS units_bought,
                 CAST(sum(CASE WHEN l.Quantity < 0 THEN -l.Quantity ELSE 0 END) AS BIGINT) AS units_returned
          FROM returns r JOIN invoice_lines l ON l.CustomerID = r.CustomerID AND l.StockCode = r.StockCode AND l.InvoiceDate <= r.InvoiceDate
          GROUP BY 1)
SELECT InvoiceNo, StockCode, CustomerID, InvoiceDate, Quantity, last_purchase, units_bought, units_returned
FROM returns LEFT JOIN known USING (row)
"""

RFM_SCORES_SQL = f"""
WITH customers AS (
  SELECT CustomerID, max(CASE WHEN Quantity > 0 THEN CAST(InvoiceDate AS DATE) END) AS last_purchase,
         count(DISTINCT CASE WHEN Quantity > 0 THEN InvoiceNo END) AS frequency, sum({PRICE_SQL} * coalesce(Quantity, 0)) AS revenue
  FROM invoice_lines WHERE CustomerID IS NOT NULL GROUP BY 1)
SELECT CustomerID, last_purchase, CAST(max(last_purchase) OVER () - last_purchase AS INTEGER) AS recency_days, frequency, CAST(revenue AS DOUBLE) AS revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM customers
"""

COHORT_RETENTION_SQL = """
WITH purchases AS (SELECT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month FROM invoice_lines
                   WHERE Quantity > 0 AND CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL),
cohorts AS (SELECT CustomerID, min(month) AS cohort_month FROM purchases GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_later, cohort_size,
       count(DISTINCT CustomerID) AS active_customers, count(DISTINCT CustomerID) / cohort_size::DOUBLE AS retention
FROM purchases JOIN cohorts USING (CustomerID) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
"""

PRICE_HISTORY_SQL = f"""
WITH priced AS (SELECT StockCode, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, {PRICE_SQL} AS price, Quantity FROM invoice_lines),
counts AS (SELECT StockCode, month, price, count(*) AS n, sum(Quantity) AS units FROM priced
           WHERE Quantity > 0 AND price > 0 AND StockCode IS NOT NULL AND month IS NOT NULL GROUP BY ALL),
months AS (SELECT StockCode, month, sum(units) OVER (PARTITION BY StockCode, month) AS units, price FROM counts
           QUALIFY row_number() OVER (PARTITION BY StockCode, month ORDER BY n DESC, price DESC) = 1),
numbered AS (SELECT *, row_number() OVER (PARTITION BY StockCode ORDER BY month) - row_number() OVER (PARTITION BY StockCode, price ORDER BY month) AS period
             FROM months)
SELECT StockCode, min(month) AS first_month, max(month) AS last_month, CAST(price AS DOUBLE) AS unit_price, CAST(sum(units) AS BIGINT) AS units_sold
FROM numbered GROUP BY StockCode, price, period
"""


def product_companions(spark: SparkSession, folder: str) -> DataFrame:
    """For each product the five others that share its invoices most closely."""
    return companions(read_table(spark, folder, "invoice_lines"), k=5).drop("invoices_either")


def customer_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for each known customer that fit what they bought and that they have not bought yet."""
    return recommendations(read_table(spark, folder, "invoice_lines"), n=10, k=5)


def returns_traced(spark: SparkSession, folder: str) -> DataFrame:
    """Every returned line with the customer's last purchase of the product and the units bought and returned so far."""
    return trace_returns(read_table(spark, folder, "invoice_lines"))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every known customer scored from 1 to 5 on how recently, how often and for how much they bought."""
    return rfm_scores(read_table(spark, folder, "invoice_lines"), levels=5)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers gained in each month still buy in the months after."""
    return cohort_retention(read_table(spark, folder, "invoice_lines"))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which each product's usual price held, and the units sold in them."""
    return price_periods(read_table(spark, folder, "invoice_lines"))


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units that each product is expected to sell in each of the coming four weeks."""
    return demand_forecast(read_table(spark, folder, "invoice_lines"), weeks=4)
