"""DataFrame-to-DataFrame operators: cleaning, labelling, features, reports,
metrics, scoring, text and models."""
