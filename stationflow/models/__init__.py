"""Statistical and machine learning models built on the daily table and the staged readings."""
