SELECT * FROM build_monthly_prices
