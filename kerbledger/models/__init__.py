"""Models fitted to Silver payments: tariffs, forecasts, site types and missing value imputation."""
