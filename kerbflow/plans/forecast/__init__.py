"""Half-hourly demand forecasting: weather, features, model and evaluation metrics."""
