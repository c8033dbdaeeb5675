SELECT
    asset_id, date, line_id, generation_per_mw, power_price_gbp_mwh, capacity_mw, ownership_fraction,
    capacity_mw * ownership_fraction AS owned_capacity_mw,
    technology, country
FROM asset_months
QUALIFY line_id = min(line_id) OVER (PARTITION BY asset_id, date)
