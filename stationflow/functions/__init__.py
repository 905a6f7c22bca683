"""Column expressions: units, dates, archive fields, forecasts, listings and distances."""
