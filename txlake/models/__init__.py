"""Models trained on the stored transactions, using MLlib or distributed aggregations."""
