"""DataFrame-to-DataFrame operators: cleaning, reports, segmentation, features,
models, forecasts and pricing."""
