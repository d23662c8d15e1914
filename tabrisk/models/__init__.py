"""Risk models: preprocessing, training, selection, storage, scoring and explanation."""
