-- Each panel row once per scenario that it belongs to, with its stage there.
SELECT
    * EXCLUDE (valid_year),
    CASE WHEN year(date) < valid_year THEN 'train' WHEN year(date) = valid_year THEN 'validation' ELSE 'test' END AS stage
FROM (
    SELECT line_id, asset_id, date, generation_per_mw, unnest([
        {scenario: 'main_all_assets', feature_spec: 'extended', subset: 'all_assets', valid_year: 2023},
        {scenario: 'main_core_features', feature_spec: 'core', subset: 'all_assets', valid_year: 2023},
        {scenario: 'main_autoreg_features', feature_spec: 'autoreg', subset: 'all_assets', valid_year: 2023},
        {scenario: 'alt_split_extended', feature_spec: 'extended', subset: 'all_assets', valid_year: 2022},
        {
            scenario: 'main_extended_' || technology, feature_spec: 'extended',
            subset: 'technology_' || technology, valid_year: 2023
        }
    ], recursive := true)
    FROM asset_months
)
