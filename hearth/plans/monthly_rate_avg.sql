-- Mean weekly rate per calendar month.
WITH rates AS (
    SELECT strftime(observation_date, '%Y-%m') AS year_month,
           avg(MORTGAGE30US) AS rate_30yr_fixed
    FROM mortgage_rates GROUP BY 1
)
SELECT * FROM rates
