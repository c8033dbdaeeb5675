SELECT line_id, asset_id, date, stage, generation_per_mw, Baseline_LastValue AS prediction
FROM scenario_baselines
WHERE scenario = 'main_all_assets'
