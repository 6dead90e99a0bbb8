"""Planning models, fitted and applied using only aggregations and joins."""
