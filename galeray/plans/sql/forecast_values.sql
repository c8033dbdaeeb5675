-- Stored forecasts with NaN as null: `y` is the actual and `p` the prediction.
SELECT *, if(isnan(generation_per_mw), NULL, generation_per_mw) AS y, if(isnan(prediction), NULL, prediction) AS p FROM forecasts
