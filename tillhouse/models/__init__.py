"""Models trained on the core table: classification, imputation, forecasting and scoring."""
