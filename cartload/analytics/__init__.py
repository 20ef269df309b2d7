"""Analytics on the stored tables: sales reports, basket analysis, account linking and ML models."""
