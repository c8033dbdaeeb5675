SELECT * EXCLUDE (source_dataset) FROM grid_weather WHERE source_dataset = 'ERA5-Land'
