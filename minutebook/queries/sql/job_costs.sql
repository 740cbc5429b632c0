-- uses: priced_jobs
SELECT * EXCLUDE (rate, cost, day, month, owner),
  rate::DOUBLE AS cost_per_min,
  cost::DOUBLE AS cost_usd
FROM priced_jobs
