-- One row per panel row and numeric feature of the extended set.
SELECT *
FROM (
    SELECT line_id, stage, COLUMNS(* EXCLUDE (
        line_id, stage, asset_id, date, technology, country, operational_status,
        generation_per_mw, generation_per_mw_lag1, generation_per_mw_roll3_mean
    ))::DOUBLE
    FROM feature_table
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (line_id, stage))))
