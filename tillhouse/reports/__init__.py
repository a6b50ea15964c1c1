"""Report functions that transform line item DataFrames into DataFrames of metrics."""
