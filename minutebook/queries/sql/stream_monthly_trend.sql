-- uses: monthly_trend
SELECT * FROM monthly_trend
