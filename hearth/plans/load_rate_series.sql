-- The rate series renamed by position.
SELECT observation_date AS date, MORTGAGE30US AS rate_30yr_fixed FROM mortgage_rates
