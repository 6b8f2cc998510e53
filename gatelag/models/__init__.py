"""Training, tuning, scoring and persistence for the arrival delay models: four regressors and four classifiers."""
